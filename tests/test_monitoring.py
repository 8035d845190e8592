"""Control charts, clock shifts, audit records, similar stretches and end forecasts, worked out by hand or by brute force.

All rows are made up for the tests.
"""

import datetime as dt
import math
import random
import statistics

import pytest

from cultiva.plans.audit import batch_audit_record
from cultiva.plans.clock_shift import alignment_shift_search
from cultiva.plans.control_charts import chart_signals
from cultiva.plans.end_forecast import cultivation_end_forecast
from cultiva.plans.similar_stretches import similar_stretch_search
from cultiva.sources.tables import SENSOR_MAP_SCHEMA
from tests.landed_data import SENSOR_MAP
from tests.test_history import at, batches, load, phases, readings

POINTS = "product string, sensor string, unit string, batch_id string, phase_start timestamp_ntz, mean_value double"
DAY = dt.timedelta(days=1)


def signals_by_hand(values):
    centre = statistics.fmean(values)
    sigma = statistics.fmean(abs(a - b) for a, b in zip(values, values[1:])) / 1.128
    found = set()
    for side in (1, -1):
        off = [(v - centre) * side for v in values]
        for i in range(len(values)):
            for rule, limit, least, back in ((1, 3, 0, 0), (2, 2, 1, 2), (3, 1, 3, 4), (4, 0, 7, 7)):
                before = sum(o > limit * sigma for o in off[max(0, i - back) : i])
                if off[i] > limit * sigma and before >= least:
                    found.add((i, rule))
    return found


def test_chart_signals_equal_a_scan_of_each_chart_however_it_is_cut(spark):
    chance = random.Random(5)
    charts = {
        "KA": [chance.gauss(0, 1) + (4 if i > 30 else 0) + (9 if i == 12 else 0) for i in range(45)],
        "LM": [i / 4 + chance.gauss(0, 1) for i in range(30)],
        "QT": [5.0] * 9,  # no spread: no signals
        "RV": [1.0],
    }
    rows = [(p, "temp1", "U1", f"{p}{i}", at("10:00:00") + i * DAY, v) for p, values in charts.items() for i, v in enumerate(values)]
    want = {(p, *signal) for p in ("KA", "LM") for signal in signals_by_hand(charts[p])}
    assert {rule for *_, rule in want} == {1, 2, 3, 4}
    for stretch in (8, 11, 1000):
        got = chart_signals(spark.createDataFrame(rows, POINTS), stretch_rows=stretch).collect()
        assert len(got) == len(want)
        assert {(r.product, int(r.batch_id[2:]), r.rule) for r in got} == want


def test_a_shift_parts_pairs_on_both_sides_of_a_minute(spark):
    stored = readings(
        spark,
        ("U1", "temp1", "10:00:10", 1.0, 1),
        ("U1", "temp2", "10:00:35", math.nan, 1),  # 10 to 35: 25 to 49 seconds part them
        ("U1", "temp1", "10:05:58.5", 1.0, 1),
        ("U1", "temp2", "10:06:03.2", -9999.0, 1),  # 58 to 63: parted by 0, 1 and 57 to 59 seconds
        ("U1", "temp2", "10:08:00", 1.0, 1),  # no partner within a minute
        ("U1", "temp1", "09:59:59", 1.0, 1),  # before the phase, but a partner
        ("U1", "temp2", "10:00:00", 1.0, 1),  # 59 to 60: parted only without a shift
        ("U1", "temp2", "11:30:00", 1.0, 1),
        ("U1", "temp1", "11:30:00", 1.0, 1),  # after the phase
    )
    b = batches(spark, (1, "U1", at("09:00:00"), at("12:00:00"), "KA1"), (2, "U1", at("09:00:00"), at("12:00:00"), "KA1"))
    p = phases(spark, *[(i, "U1", at("10:00:00"), at("11:00:00"), "cultivation") for i in (1, 2)])
    got = alignment_shift_search(stored, b, p, spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA)).collect()
    pairs = [(10, 35), (58, 63), (59, 60)]
    parted = [sum((a + s) // 60 != (z + s) // 60 for a, z in pairs) for s in range(60)]
    best = min(range(60), key=lambda s: (parted[s], s))
    assert [tuple(r) for r in got] == [("U1", "KA1", "temp", 3, parted[30], best, parted[best])]


def test_audit_record_lists_phases_loads_bad_values_and_outages(spark):
    stored = readings(
        spark,
        ("U1", "temp1", "09:50:00", 1.0, 1),
        ("U1", "temp1", "10:00:00", 1.0, 1),
        ("U1", "temp1", "10:00:00", 1.0, 1),  # written twice
        ("U1", "temp1", "10:00:00", -9999.0, 2),  # and loaded again
        ("U1", "temp1", "10:04:00", -9999.0, 1),
        ("U1", "temp1", "10:04:00", 5.0, 2),
        ("U1", "ph1", "10:30:00", math.nan, 1),
        ("U1", "ph1", "13:00:00", 7.0, 1),
    )
    b = batches(
        spark,
        (1, "U1", at("10:00:00"), at("11:00:00"), "KA1"),
        (2, "U1", at("10:00:00"), at("11:00:00"), "KA1"),
        (3, "U1", at("10:02:00"), at("10:03:00"), "KA1"),
        (4, "U2", at("10:00:00"), at("11:00:00"), "KA2"),
        (5, "U1", at("11:00:00"), at("10:00:00"), "KA3"),  # reversed: no record
        (6, "U1", at("10:00:00"), at("11:00:00"), "TEST1"),
    )
    p = phases(spark, (1, "U1", at("10:00:00"), None, "cultivation"), (2, "U1", at("10:00:00"), None, "cultivation"))
    got = {r.batch_id: r for r in batch_audit_record(stored, b, p).collect()}
    assert set(got) == {"KA1", "KA2"}
    first = got["KA1"]
    assert [tuple(x) for x in first.phases] == [(at("10:00:00"), None, "cultivation")]
    assert [tuple(x) for x in first.loads] == [("made.tsv", load(1), 3, 1), ("made.tsv", load(2), 2, 2)]
    assert [tuple(x) for x in first.sensors] == [("ph1", 1, 1), ("temp1", 2, 1)]
    # The gap that ends when the batch begins is not in it.
    assert [tuple(x) for x in first.outages] == [("ph1", at("10:30:00"), at("13:00:00"))]
    assert list(got["KA2"][2:]) == [[], [], [], []]


def test_similar_stretch_ignores_level_own_minutes_and_gaps(spark):
    shape = [0.0, 1.0, 3.0, 2.0]
    flat = [0.0, 0.0, 0.1]

    def series(unit, values):
        return [(unit, "temp1", f"10:{i:02}:00", v, 1) for i, v in enumerate(values)]

    own = series("U1", shape + flat + [20 + v for v in shape])
    other = series("U2", flat + [50 + 2 * v for v in shape] + [-9999.0] + shape[:3])
    stored = readings(spark, *own, *other)
    b = batches(
        spark,
        (1, "U1", at("10:00:00"), at("11:00:00"), "KA1"),
        (2, "U2", at("10:00:00"), at("10:06:59"), "KA2"),
        (3, "U2", at("10:07:00"), at("10:09:00"), "KA3"),  # too short
    )
    found = similar_stretch_search(stored, b, "U1", "temp1", at("10:00:00"), 4).collect()
    got = {r.batch_id: (r.first_minute, r.distance) for r in found}
    assert set(got) == {"KA1", "KA2"}
    assert got["KA1"] == (at("10:07:00"), pytest.approx(0))
    assert got["KA2"] == (at("10:03:00"), pytest.approx(math.sqrt(5 / 4)))
    assert similar_stretch_search(stored, b, "U1", "temp1", at("10:09:00"), 4).count() == 0


@pytest.fixture(scope="module")
def runs():
    """Cultivations of 6 to 12 hours on 26 units whose pH falls and swings with the share of the run that has passed."""
    chance = random.Random(9)
    out = []
    for u in range(26):
        seconds = int(3600 * chance.uniform(6, 12))
        values = []
        for t in range(0, seconds, 300):
            share = t / seconds
            values.append((t, 7 - share / 2 + math.sin(12 * share) / 20 + chance.gauss(0, 0.003)))
        out.append((f"U{u:02}", seconds, values))
    return out


def forecast(spark, runs):
    start = at("00:00:00")
    stored = [(u, "ph1", start + dt.timedelta(seconds=t), v, "made.tsv", load(1)) for u, _, values in runs for t, v in values]
    schema = readings(spark, ("U", "ph1", "10:00:00", 0.0, 1)).schema
    ends = [(i, u, start, start + dt.timedelta(seconds=n)) for i, (u, n, _) in enumerate(runs)]
    b, p = batches(spark, *[(*e, "KA1") for e in ends]), phases(spark, *[(*e, "cultivation") for e in ends])
    rows = cultivation_end_forecast(spark.createDataFrame(stored, schema), b, p).collect()
    return {(r.unit, (r.forecast_at - start).seconds // 3600): r.predicted_end and (r.predicted_end - start).total_seconds() for r in rows}


def test_end_forecasts_beat_the_usual_length_and_know_nothing_of_the_future(spark, runs):
    told = forecast(spark, runs)
    length = {u: n for u, n, _ in runs}
    assert set(told) == {(u, h) for u, n in length.items() for h in range(1, 13) if h * 3600 < n}
    assert all(end > hour * 3600 for (_, hour), end in told.items())
    usual = {u: statistics.median(n for v, n in length.items() if v != u) for u in length}
    error = statistics.median(abs(end - length[u]) for (u, _), end in told.items())
    assert error <= statistics.median(abs(usual[u] - length[u]) for u, _ in told) / 4

    unit, _, values = runs[3]
    cut = [(unit, 4 * 3600 + 60, [(t, v if t <= 4 * 3600 else 1.0) for t, v in values])]
    again = forecast(spark, runs[:3] + cut + runs[4:])
    assert [again[unit, h] for h in range(1, 5)] == [told[unit, h] for h in range(1, 5)]


def test_the_only_unit_has_no_forecast_and_silent_units_have_one(spark, runs):
    assert set(forecast(spark, runs[:1]).values()) == {None}
    silent = [(u, n, values if i else values[:1]) for i, (u, n, values) in enumerate(runs[:3])]
    assert None not in forecast(spark, silent).values()
