"""Reports over a few built rows, with every expected value worked out by hand.

The rows hold a repeated reading, a corrected one, NaN and fault values, readings on and beyond the
phase's bounds, and phases whose bounds are broken.
"""

import datetime as dt
import math

import pytest

from cultiva.plans import differences

HOUR = dt.timedelta(hours=1)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-06-01 {text}")


def readings(spark, rows):
    """Rows (unit, sensor, time, value) or with a load number."""
    full = [(u, s, at(t), v, "made.tsv", dt.datetime(2024, 7, 1 + (n[0] if n else 0))) for u, s, t, v, *n in rows]
    return spark.createDataFrame(
        full, "unit string, sensor string, ts timestamp_ntz, value double, source_file string, loaded_at timestamp_ntz"
    )


@pytest.fixture(scope="module")
def intervals(spark):
    batches = [(1, "U1", at("08:00:00"), at("20:00:00"), "KA1"), (2, "U1", at("21:00:00"), at("22:00:00"), "TEST1")]
    phases = [
        (1, "U1", at("10:00:00"), at("11:00:00"), "cultivation"),
        (2, "U1", at("12:00:00"), at("11:30:00"), "cultivation"),
        (3, "U1", at("13:00:00"), None, "cultivation"),
        (4, "U1", at("21:00:00"), at("22:00:00"), "cultivation"),
    ]
    return (
        spark.createDataFrame(batches, "id long, unit string, start_date timestamp_ntz, end_date timestamp_ntz, batch_id string"),
        spark.createDataFrame(phases, "id long, unit string, start_date timestamp_ntz, end_date timestamp_ntz, batch_phase string"),
    )


@pytest.fixture(scope="module")
def measured(spark):
    return readings(
        spark,
        [
            ("U1", "temp1", "10:00:00", 30.0),
            ("U1", "temp1", "10:00:00", 30.0),
            ("U1", "temp1", "10:00:00", 31.0, 1),
            ("U1", "temp1", "11:00:00", 33.0),
            ("U1", "temp1", "11:00:01", 99.0),
            ("U1", "temp1", "12:00:00", 99.0),
            ("U1", "temp1", "13:30:00", 99.0),
            ("U1", "temp1", "21:30:00", 99.0),
            ("U2", "temp1", "10:30:00", 99.0),
            ("U1", "temp2", "10:30:10", math.nan),
            ("U1", "temp2", "10:31:10", 30.0),
            ("U1", "ph1", "10:15:00", -9999.0),
            ("U1", "ph1", "10:20:00", 7.0),
        ],
    )


def test_minutes_truncated_or_rounded(spark, intervals):
    r = readings(
        spark,
        [
            ("U1", "temp1", "10:05:50", 30.0),
            ("U1", "temp2", "10:05:10", 31.0),
            ("U1", "temp2", "10:05:20", 32.0),
            ("U1", "ph1", "10:05:00", 7.0),
            ("U1", "ph2", "10:05:29", 7.5),
            # Channel 1 lies just before the phase, in the same nearest minute as channel 2.
            ("U1", "temp1", "09:59:40", 20.0),
            ("U1", "temp2", "10:00:10", 21.0),
            ("U1", "ph1", "09:59:30", 6.0),
            ("U1", "ph2", "10:00:00", 8.0),
        ],
    )
    got = sorted(tuple(x) for x in differences.truncated_minute_differences(r, *intervals).collect())
    assert got == [("U1", "KA1", at("10:05:00"), 1.0, 0.5), ("U1", "KA1", at("10:05:00"), 2.0, 0.5)]
    got = [tuple(x) for x in differences.all_batch_differences(r, *intervals).collect()]
    assert got == [("U1", "KA1", at("10:00:00"), 1.0, 2.0)]
    got = [tuple(x) for x in differences.merged_sensor_difference(r, *intervals, batch_id="KA1").collect()]
    assert got == [("KA1", at("10:00:00"), 1.0, 2.0)]
    got = [tuple(x) for x in differences.sensor_disagreement_summary(r, *intervals).orderBy("sensor_type").collect()]
    assert got == [("U1", "KA1", "ph", 2, 0, 1.25, 1.25, 2.0), ("U1", "KA1", "temp", 1, 0, 1.0, 1.0, 1.0)]
