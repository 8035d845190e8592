"""Thinned series against the laws they must keep, on stored tables and on random walks made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from cultiva.plans.archive import archive_compressed_series
from cultiva.sources.tables import READINGS_SCHEMA, SENSOR_MAP_SCHEMA, read_readings, read_sensor_map
from tests.landed_data import SENSOR_MAP

ERROR = {"temp1": 0.2, "temp2": 0.2, "ph1": 0.05, "ph2": 0.05}
START = dt.datetime(2024, 6, 1)
LOADED = dt.datetime(2024, 7, 1)


def _worst(series, a, b):
    """Greatest distance of the readings between two places from the line that joins them."""
    (t0, v0), (t1, v1) = series[a], series[b]
    span = (t1 - t0).total_seconds()
    return max((abs(v - v0 - (v1 - v0) * (t - t0).total_seconds() / span) for t, v in series[a + 1 : b]), default=0.0)


def check(rows, kept):
    """Hold ``kept`` (unit, sensor, ts, value) against every law; ``rows`` are stored readings."""
    current = {}
    for unit, sensor, ts, value, _, loaded in rows:
        if (unit, sensor, ts) not in current or loaded > current[unit, sensor, ts][0]:
            current[unit, sensor, ts] = (loaded, value)
    series = defaultdict(list)
    for (unit, sensor, ts), (_, value) in sorted(current.items()):
        if not math.isnan(value):
            series[unit, sensor].append((ts, value))
    chosen = set(kept)
    assert len(chosen) == len(kept)
    assert chosen <= {(*k, *r) for k, rs in series.items() for r in rs}
    for key, readings in series.items():
        limit, cuts = ERROR[key[1]], [0]
        cuts += [i for i in range(1, len(readings)) if (readings[i][0] - readings[i - 1][0]).total_seconds() > 300]
        for first, stop in zip(cuts, [*cuts[1:], len(readings)], strict=True):
            piece = readings[first:stop]
            places = [i for i, r in enumerate(piece) if (*key, *r) in chosen]
            assert places[0] == 0 and places[-1] == len(piece) - 1
            assert all(_worst(piece, a, b) <= limit + 1e-9 for a, b in zip(places, places[1:], strict=False))
            assert all(_worst(piece, a, b) > limit - 1e-9 for a, b in zip(places, places[2:], strict=False))


@pytest.mark.parametrize("span_minutes", [7, 60 * 24 * 30])
def test_random_series(spark, span_minutes):
    rng, rows = random.Random(span_minutes), []
    for unit, step in (("U1", 0.0), ("U2", 0.02), ("U3", 0.3)):  # one constant, one slow, one restless
        ts, value = START, 30.0
        for _ in range(400):
            ts += dt.timedelta(seconds=rng.choice([20, 60, 60, 60, 61.5] + [300, 301] * (rng.random() < 0.1)))
            value += rng.gauss(0, step)
            rows.append((unit, "temp1", ts, value, "made.tsv", LOADED))
    rows += [rows[5], (*rows[7][:3], 99.0, "made.tsv", LOADED + dt.timedelta(1)), (*rows[9][:3], math.nan, "made.tsv", LOADED + dt.timedelta(1))]
    rows += [("U4", "ph1", START, 7.0, "made.tsv", LOADED), ("U4", "ph2", START, math.nan, "made.tsv", LOADED)]
    tables = spark.createDataFrame(rows, READINGS_SCHEMA), spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA)
    kept = [tuple(r) for r in archive_compressed_series(*tables, span_seconds=60 * span_minutes).collect()]
    check(rows, kept)


def test_stored_series(spark, data_root):
    readings = read_readings(spark, str(data_root / "odd"))
    kept = [tuple(r) for r in archive_compressed_series(readings, read_sensor_map(spark, str(data_root / "odd"))).collect()]
    rows = [tuple(r) for r in readings.collect()]
    check(rows, kept)
    assert len(kept) < 0.7 * len(rows)
