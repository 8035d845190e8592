"""The process history, the summary's revisions, repaired bounds and the comparison of landed files, worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import math

from cultiva.plans.history import process_history_table, summary_revision_history
from cultiva.plans.reconcile import landed_store_reconciliation
from cultiva.plans.repair import repair_interval_bounds
from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA, LANDED_LINES_SCHEMA, READINGS_SCHEMA, SENSOR_MAP_SCHEMA
from tests.landed_data import SENSOR_MAP


def at(text: str, day: int = 1) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-06-{day:02} {text}")


def load(n: int) -> dt.datetime:
    return dt.datetime(2024, 7, n)


def batches(spark, *rows):
    return spark.createDataFrame(list(rows), BATCH_INFO_SCHEMA)


def phases(spark, *rows):
    return spark.createDataFrame(list(rows), BATCH_PHASE_SCHEMA)


def readings(spark, *rows):
    return spark.createDataFrame([(u, s, at(t), v, "made.tsv", load(n)) for u, s, t, v, n in rows], READINGS_SCHEMA)


def test_history_merges_probes_and_names_what_runs(spark):
    stored = readings(
        spark,
        ("U1", "temp1", "10:00:10", 30.0, 1),
        ("U1", "temp1", "09:59:40", 32.0, 1),  # the same minute: the probe's mean is 31
        ("U1", "temp2", "10:00:29.999999", 35.0, 1),
        ("U1", "ph1", "10:00:30", 7.0, 1),  # the next minute
        ("U1", "ph2", "10:01:00", -9999.0, 1),
        ("U1", "temp1", "10:05:00", 40.0, 1),
        ("U1", "temp1", "10:05:00", math.nan, 2),  # the current value is NaN: no row
        ("U1", "temp1", "10:10:00", 1.0, 1),
        ("U1", "temp1", "10:12:00", 2.0, 1),
        ("U1", "temp1", "10:21:00", 3.0, 1),
        ("U2", "temp1", "10:00:00", 4.0, 1),
    )
    b = batches(
        spark,
        (1, "U1", at("09:00:00"), at("10:12:00"), "KA1"),
        (2, "U1", at("10:12:00"), at("23:00:00"), "nan"),  # starts where the first ends: the later start counts
        (4, "U1", at("10:00:30"), at("10:01:30"), "KA4"),
        (3, "U1", at("10:00:30"), at("10:01:30"), "KA3"),  # the same start: the lower id counts
        (5, "U1", at("10:20:00"), None, "KA5"),
    )
    p = phases(
        spark,
        (1, "U1", at("09:30:30"), dt.datetime(2990, 1, 1), "cultivation"),  # runs on while shorter ones come and go
        (2, "U1", at("10:05:00"), at("10:10:59"), "Cultivation "),
        (3, "U1", at("10:12:30"), at("10:12:50"), "preperation"),  # holds no whole minute
    )
    table = process_history_table(stored, b, p, spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA))
    long = ("cultivation", at("09:30:30"))
    assert sorted(tuple(r) for r in table.collect()) == [
        ("U1", at("10:00:00"), 33.0, 2, None, 0, "KA1", *long, 29),
        ("U1", at("10:01:00"), None, 0, 7.0, 1, "KA3", *long, 30),
        ("U1", at("10:10:00"), 1.0, 1, None, 0, "KA1", "Cultivation ", at("10:05:00"), 5),
        ("U1", at("10:12:00"), 2.0, 1, None, 0, None, *long, 41),
        ("U1", at("10:21:00"), 3.0, 1, None, 0, None, *long, 50),
        ("U2", at("10:00:00"), 4.0, 1, None, 0, None, None, None, None),
    ]


def test_revisions_follow_the_loads(spark):
    b = batches(spark, (1, "U1", at("08:00:00"), at("20:00:00"), "KA1"), (2, "U1", at("08:00:00"), at("20:00:00"), "KA1"))
    p = phases(
        spark,
        (1, "U1", at("10:00:00"), at("11:00:00"), "cultivation"),
        (2, "U1", at("10:30:00"), at("11:30:00"), "cultivation"),  # as long, so both make one summary row
    )
    stored = readings(
        spark,
        ("U1", "temp1", "10:00:00", 30.0, 1),
        ("U1", "temp2", "10:00:00", 31.0, 1),
        ("U1", "ph1", "10:00:00", 7.0, 1),  # no row yet: ph2 is missing
        ("U1", "ph2", "10:00:00", 7.5, 2),
        ("U1", "ph2", "10:00:00", 7.5, 2),
        ("U1", "ph2", "10:00:00", 7.5, 3),  # sent again without a change
        ("U1", "temp1", "10:45:00", 33.0, 4),  # in both phases: counted as one, and twice in the mean
        ("U1", "temp1", "10:00:00", 36.0, 5),
        ("U1", "temp2", "10:00:00", math.nan, 5),
        ("U1", "temp2", "10:00:00", math.nan, 6),
        ("U1", "temp2", "10:00:00", 31.0, 7),
        ("U1", "temp1", "12:00:00", 99.0, 8),
    )
    rows = [tuple(r)[3:] for r in summary_revision_history(stored, b, p).orderBy("revision").collect()]
    ends = [load(4), load(5), load(7), None]
    nan_row = rows.pop(2)
    assert nan_row[:6] == (3, load(5), load(7), 0, 2, 34.0) and math.isnan(nan_row[6])
    assert rows == [
        (1, load(2), ends[0], 1, 0, 30.0, 31.0, 7.0, 7.5),
        (2, load(4), ends[1], 1, 0, 32.0, 31.0, 7.0, 7.5),
        (4, load(7), ends[3], 0, 1, 34.0, 31.0, 7.0, 7.5),
    ]


def test_bounds_are_repaired_from_the_timeline(spark):
    b = batches(
        spark,
        (1, "U1", at("08:00:00"), None, "KA1"),
        (9, "U1", at("08:00:00"), None, "KA1"),
        (2, "U1", at("12:00:00"), at("10:00:00"), None),
        (3, "U1", None, at("10:00:00"), "KA3"),
        (4, "U1", None, at("08:00:00"), "KA4"),
        (5, "U1", None, None, "KA5"),
        (6, "U2", at("08:00:00"), None, "KA6"),
        (7, "U2", at("08:00:00"), at("08:00:00"), "KA7"),
    )
    p = phases(spark, (1, "U1", at("08:00:00"), None, "cultivation"), (2, "U1", at("09:00:00"), at("09:30:00"), "preperation"), (3, "U2", at("07:00:00"), None, "x"))
    got = {(r[0], r[1]): (r[3], r[4], r[5], r[6]) for r in repair_interval_bounds(b, p).collect()}
    assert got == {
        ("batch_info", 1): (at("08:00:00"), at("10:00:00"), "KA1", "filled"),
        ("batch_info", 2): (at("10:00:00"), at("12:00:00"), None, "swapped"),
        ("batch_info", 3): (at("08:00:00"), at("10:00:00"), "KA3", "filled"),
        ("batch_info", 4): (None, at("08:00:00"), "KA4", "open"),
        ("batch_info", 5): (None, None, "KA5", "open"),
        ("batch_info", 6): (at("08:00:00"), None, "KA6", "open"),
        ("batch_info", 7): (at("08:00:00"), at("08:00:00"), "KA7", None),
        ("batch_phase", 1): (at("08:00:00"), at("09:00:00"), "cultivation", "filled"),
        ("batch_phase", 2): (at("09:00:00"), at("09:30:00"), "preperation", None),
        ("batch_phase", 3): (at("07:00:00"), at("08:00:00"), "x", "filled"),
    }


def test_landed_files_against_the_store(spark):
    lines = [
        "timestamp\tvalue",
        "2024-06-01 10:00:00\t30",  # same
        "2024-06-01 10:01:00\t31.5",  # changed by 0.5
        "2024-06-01 10:01:00\t31.5",
        "2024-06-01 10:02:00\tNA",  # NaN, as stored
        "2024-06-01 10:03:00\tNA",  # NaN, a number is stored
        "2024-06-01 10:04:00\tERR",  # invalid, but its time is not missing
        "never\t1",
        "2024-06-01 10:06:00\t36",  # new
    ]
    landed = [("U1_20240601_Temp1.tsv", i + 1, line, load(9)) for i, line in enumerate(lines)]
    landed += [("U9_20240601_PH1.tsv", i + 1, line, load(9)) for i, line in enumerate(["timestamp\tvalue", "never\t1"])]
    stored = readings(
        spark,
        ("U1", "temp1", "09:59:59", 1.0, 1),
        ("U1", "temp1", "10:00:00", 29.0, 1),
        ("U1", "temp1", "10:00:00", 30.0, 2),
        ("U1", "temp1", "10:01:00", 32.0, 1),
        ("U1", "temp1", "10:02:00", math.nan, 1),
        ("U1", "temp1", "10:03:00", 33.0, 1),
        ("U1", "temp1", "10:04:00", 34.0, 1),
        ("U1", "temp1", "10:05:00", 35.0, 1),  # missing in the file
        ("U1", "temp1", "10:05:00", 35.5, 2),
        ("U1", "temp2", "10:05:30", 35.0, 1),
        ("U2", "temp1", "10:05:30", 35.0, 1),
    )
    report = landed_store_reconciliation(
        spark.createDataFrame(landed, LANDED_LINES_SCHEMA), stored, spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA)
    )
    assert sorted(tuple(r) for r in report.collect()) == [
        ("U1_20240601_Temp1.tsv", "U1", "temp1", 8, 2, 1, 2, 3, 0.5, at("10:00:00"), at("10:06:00"), 1),
        ("U9_20240601_PH1.tsv", "U9", "ph1", 1, 1, 0, 0, 0, None, None, None, 0),
    ]
