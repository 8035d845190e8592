"""Scalar rules: zone-free minutes, duration text, strict parsing, file names, batch kinds."""

import datetime as dt

from pyspark.sql import functions as F

from cultiva.functions.filenames import file_kind, file_stem, file_suffix, file_unit
from cultiva.functions.labels import batch_kind, is_production, normalize_missing
from cultiva.functions.parsing import parse_timestamp, parse_value
from cultiva.functions.timecols import format_duration, nearest_minute, seconds_between, truncate_minute


def test_nearest_minute_is_half_up_and_zone_free(spark):
    rows = [
        (dt.datetime(2022, 3, 27, 2, 30, 31),),
        (dt.datetime(2024, 3, 1, 10, 4, 29, 999999),),
        (dt.datetime(2024, 3, 1, 10, 4, 30),),
        (dt.datetime(1969, 12, 31, 23, 59, 29, 999999),),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(nearest_minute("ts")).collect()]
    assert got == [
        dt.datetime(2022, 3, 27, 2, 31),
        dt.datetime(2024, 3, 1, 10, 4),
        dt.datetime(2024, 3, 1, 10, 5),
        dt.datetime(1969, 12, 31, 23, 59),
    ]
    trunc = [r[0] for r in df.select(truncate_minute("ts")).collect()]
    assert trunc[0] == dt.datetime(2022, 3, 27, 2, 30)


def test_seconds_between_ignores_clock_changes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 3, 27, 1, 30), dt.datetime(2022, 3, 27, 3, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(seconds_between("a", "b")).first()[0] == 5400.0


def test_format_duration(spark):
    df = spark.createDataFrame([(77280,), (93784,), (0,)], "s long")
    assert [r[0] for r in df.select(format_duration("s")).collect()] == [
        "0 days 21:28:00",
        "1 days 02:03:04",
        "0 days 00:00:00",
    ]


def test_parse_timestamp_is_strict(spark):
    texts = [
        "2024-07-19 16:42:05.340",
        "2024-07-19 16:42:05",
        "2022-03-27 02:30:31",
        "2024-02-30 00:00:00",
        "2024-07-19 24:00:00",
        "2024-07-19 16:42:05.1234567",
        "2024",
        "2024-07-19T16:42:05",
        "",
        None,
    ]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[:3] == [
        dt.datetime(2024, 7, 19, 16, 42, 5, 340000),
        dt.datetime(2024, 7, 19, 16, 42, 5),
        dt.datetime(2022, 3, 27, 2, 30, 31),
    ]
    assert got[3:] == [None] * 7


def test_parse_value(spark):
    texts = ["7.1", "-3", "+0.5", ".5", "1.", "NA", "", None, "nan", "3,14", "ERR", "1e5", " 7"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(parse_value("t")).collect()]
    assert got[:5] == [7.1, -3.0, 0.5, 0.5, 1.0]
    assert all(x != x for x in got[5:9])
    assert got[9:] == [None, None, None, None]


def test_file_name_parts(spark):
    names = ["FX0000_20240719-164113_PH1.tsv", "FX01_2024_batch_info.csv", "FX02_2024_Temp3", "a.b_c.tsv", "plain"]
    df = spark.createDataFrame([(x,) for x in names], "n string")
    got = [tuple(r) for r in df.select(file_stem("n"), file_unit("n"), file_kind("n"), file_suffix("n")).collect()]
    assert got == [
        ("FX0000_20240719-164113_PH1", "FX0000", "PH1", "PH1"),
        ("FX01_2024_batch_info", "FX01", "batch_info", "info"),
        ("FX02_2024_Temp3", "FX02", "Temp3", "Temp3"),
        ("a.b_c", "a.b", None, "c"),
        ("plain", "plain", None, "plain"),
    ]


def test_batch_labels(spark):
    ids = ["KAPL010000", None, "", "NaN", " NaN", "NAN", "TEST_042", "TESTRUN3", "test_7", "N/A", "null"]
    df = spark.createDataFrame([(x,) for x in ids], "b string")
    got = df.select(batch_kind("b"), is_production("b"), normalize_missing("b")).collect()
    assert [r[0] for r in got] == [
        "production",
        "idle",
        "idle",
        "idle",
        "production",
        "production",
        "test",
        "test",
        "production",
        "idle",
        "idle",
    ]
    assert [r[1] for r in got] == [r[0] == "production" for r in got]
    assert [r[2] for r in got][3:6] == [None, " NaN", "NAN"]
    assert df.select(F.count(F.when(is_production("b"), 1))).first()[0] == 4
