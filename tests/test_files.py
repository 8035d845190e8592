"""Landed files on disk and report files: exact round trips."""

import datetime as dt
from pathlib import Path

from cultiva.plans.ingest import coerce_types
from cultiva.sources.landed import read_landed_files
from cultiva.sources.tables import SENSOR_MAP_SCHEMA
from tests.landed_data import SENSOR_MAP


def _local(p: str) -> Path:
    return Path(p[len("file:"):] if p.startswith("file:") else p)


def test_files_on_disk_read_as_numbered_lines(spark, scratch):
    folder = _local(scratch)
    folder.mkdir(parents=True)
    (folder / "U7_20240601_Temp1.tsv").write_text("value\ttimestamp\r\n1.5\t2024-06-01 10:00:00\r\n\r\n2\t2024-06-01 10:01:00\r\n")
    (folder / "U7_20240601_PH2.tsv").write_text("timestamp\tvalue\n2024-06-01 10:00:30\t7\n")
    (folder / "notes.txt").write_text("ignore me\n")
    lines = read_landed_files(spark, str(folder), "*.tsv", received_at=dt.datetime(2024, 6, 2))
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("U7_20240601_PH2.tsv", 1, "timestamp\tvalue"),
        ("U7_20240601_PH2.tsv", 2, "2024-06-01 10:00:30\t7"),
        ("U7_20240601_Temp1.tsv", 1, "value\ttimestamp\r"),
        ("U7_20240601_Temp1.tsv", 2, "1.5\t2024-06-01 10:00:00\r"),
        ("U7_20240601_Temp1.tsv", 3, "\r"),
        ("U7_20240601_Temp1.tsv", 4, "2\t2024-06-01 10:01:00\r"),
    ]
    smap = spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA)
    typed = sorted((r["sensor"], r["ts"], r["value"]) for r in coerce_types(lines, smap).collect())
    assert typed == [
        ("ph2", dt.datetime(2024, 6, 1, 10, 0, 30), 7.0),
        ("temp1", dt.datetime(2024, 6, 1, 10, 0), 1.5),
        ("temp1", dt.datetime(2024, 6, 1, 10, 1), 2.0),
    ]


def test_lines_of_a_file_read_in_many_blocks_keep_their_numbers(spark, scratch):
    folder = _local(scratch)
    folder.mkdir(parents=True)
    long_file = [f"line {i} " + "x" * (i % 50) for i in range(1, 401)]
    long_file[100] = long_file[399] = ""
    (folder / "a.tsv").write_text("\n".join(long_file) + "\n")
    (folder / "b.tsv").write_text("one\ntwo")
    (folder / "c.tsv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_landed_files(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 10
        got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("a.tsv", i, line) for i, line in enumerate(long_file, 1)]
    assert got == want + [("b.tsv", 1, "one"), ("b.tsv", 2, "two")]
