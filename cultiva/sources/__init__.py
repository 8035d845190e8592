"""Readers and writers: stored Parquet tables, landed text files, JDBC and report sinks."""
