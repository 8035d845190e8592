"""Read the stored process tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``readings``, ``batch_info``, ``batch_phase``, ``landed_lines`` and
``sensor_map``.  Reads are lazy; Catalyst pushes column selections and
filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = (
    "unit string, sensor string, ts timestamp_ntz, value double, "
    "source_file string, loaded_at timestamp_ntz"
)
BATCH_INFO_SCHEMA = (
    "id bigint, unit string, start_date timestamp_ntz, end_date timestamp_ntz, batch_id string"
)
BATCH_PHASE_SCHEMA = (
    "id bigint, unit string, start_date timestamp_ntz, end_date timestamp_ntz, batch_phase string"
)
LANDED_LINES_SCHEMA = "file_name string, line_no int, line string, received_at timestamp_ntz"
SENSOR_MAP_SCHEMA = "file_suffix string, sensor string, sensor_type string, channel int"

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "batch_info": BATCH_INFO_SCHEMA,
    "batch_phase": BATCH_PHASE_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "sensor_map": SENSOR_MAP_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_info")


def read_phases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_phase")


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def read_sensor_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_map")
