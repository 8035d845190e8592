"""Operators against brute-force versions on small random inputs with odd rows."""

import datetime as dt
import random
from collections import Counter
from cultiva.operators.alignment import asof_pairs, minute_pairs
from cultiva.operators.intervals import range_join
from cultiva.operators.runs import coalesce_runs, overlapping_pairs, split_by_month

T0 = dt.datetime(2024, 1, 1)


def _rand_ts(rng, span_s):
    return T0 + dt.timedelta(seconds=rng.randrange(span_s), microseconds=rng.choice([0, 0, 500000, 999999]))


def _intervals(rng, n, span_s):
    rows = []
    for i in range(n):
        s = _rand_ts(rng, span_s)
        kind = rng.random()
        if kind < 0.1:
            e = None
        elif kind < 0.2:
            e = s - dt.timedelta(minutes=5)
        elif kind < 0.3:
            e = s + dt.timedelta(days=400)
        else:
            e = s + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        if rng.random() < 0.05:
            s = None
        rows.append((i, rng.choice(["A", "B"]), s, e))
    rows.append((n, "A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3)))
    return rows


def test_binned_range_join_equals_brute_force(spark):
    rng = random.Random(3)
    span = 2 * 86400
    ivs = _intervals(rng, 60, span)
    pts = [(j, rng.choice(["A", "B", "C"]), _rand_ts(rng, span)) for j in range(400)]
    pts.append((999, "A", T0 + dt.timedelta(hours=3)))
    pts.append((1000, "A", None))
    idf = spark.createDataFrame(ivs, "iv long, unit string, s timestamp_ntz, e timestamp_ntz")
    pdf = spark.createDataFrame(pts, "pt long, unit string, ts timestamp_ntz")
    want = Counter(
        (p[0], i[0])
        for p in pts
        for i in ivs
        if p[1] == i[1] and p[2] is not None and i[2] is not None and i[3] is not None and i[2] <= p[2] <= i[3]
    )
    for width, max_bins, bc in [(3600, 24 * 366, 2_000_000), (600, 50, 0), (86400, 2, 10)]:
        got = range_join(pdf, idf, ts="ts", start="s", end="e", bin_seconds=width, max_bins=max_bins, broadcast_rows=bc)
        assert Counter((r["pt"], r["iv"]) for r in got.collect()) == want


def test_range_join_plan_has_no_nested_loop(spark):
    idf = spark.createDataFrame([(1, "A", T0, T0 + dt.timedelta(hours=2))], "iv long, unit string, s timestamp_ntz, e timestamp_ntz")
    pdf = spark.createDataFrame([(1, "A", T0)], "pt long, unit string, ts timestamp_ntz")
    plan = range_join(pdf, idf, ts="ts", start="s", end="e")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    ivs = _intervals(rng, 50, 86400)
    ivs += [(100, "A", T0, T0 + dt.timedelta(hours=1)), (101, "A", T0, T0 + dt.timedelta(hours=1))]
    ivs += [(102, "A", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2))]
    df = spark.createDataFrame(ivs, "id long, unit string, s timestamp_ntz, e timestamp_ntz")
    ok = [i for i in ivs if i[2] is not None and i[3] is not None and i[2] <= i[3]]
    want = Counter(
        (a[0], b[0]) for a in ok for b in ok if a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3]
    )
    for max_bins in (24 * 366, 3):
        got = overlapping_pairs(df, key="unit", id_col="id", start="s", end="e", max_bins=max_bins)
        assert Counter((r["id_a"], r["id_b"]) for r in got.collect()) == want


def test_coalesce_runs_chain_touching_intervals(spark):
    rows = [
        ("A", T0, T0 + dt.timedelta(hours=1)),
        ("A", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)),
        ("A", T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=40)),
        ("A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4)),
        ("A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4)),
        ("B", T0, T0),
    ]
    df = spark.createDataFrame(rows, "unit string, s timestamp_ntz, e timestamp_ntz")
    got = sorted(tuple(r) for r in coalesce_runs(df, ["unit"], "s", "e").select("unit", "run_start", "run_end", "n_rows").collect())
    assert got == [
        ("A", T0, T0 + dt.timedelta(hours=2), 3),
        ("A", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4), 2),
        ("B", T0, T0, 1),
    ]


def test_split_by_month_clips_at_month_edges(spark):
    rows = [(dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 3, 1, 0))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [(r["month"], r["piece_start"], r["piece_end"]) for r in split_by_month(df, "s", "e").orderBy("month").collect()]
    assert got == [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 31, 12), dt.datetime(2024, 2, 1)),
        (dt.date(2024, 2, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)),
    ]


def _series(rng, n):
    seen = set()
    rows = []
    while len(rows) < n:
        k = rng.choice(["A", "B"])
        ts = _rand_ts(rng, 4 * 86400)
        if (k, ts) in seen:
            continue
        seen.add((k, ts))
        rows.append((k, ts, float(rng.randrange(100))))
    return rows


def test_minute_pairs_and_asof_equal_brute_force(spark):
    rng = random.Random(17)
    c1 = [("A", "temp", _rand_ts(rng, 6 * 3600), float(i)) for i in range(200)]
    c2 = [("A", "temp", _rand_ts(rng, 6 * 3600), float(100 + i)) for i in range(200)]
    c2 = list({r[2]: r for r in c2}.values())
    d1 = spark.createDataFrame(c1, "unit string, sensor_type string, ts timestamp_ntz, value double")
    d2 = spark.createDataFrame(c2, "unit string, sensor_type string, ts timestamp_ntz, value double")

    def nm(ts):
        x = ts + dt.timedelta(seconds=30)
        return x.replace(second=0, microsecond=0)

    want = Counter((b[2], a[2]) for b in c2 for a in c1 if nm(a[2]) == nm(b[2]))
    got = Counter((r["ts_2"], r["ts_1"]) for r in minute_pairs(d2, d1).collect())
    assert got == want

    lag = dt.timedelta(seconds=120)
    want_asof = {}
    for b in c2:
        cands = [a for a in c1 if a[2] <= b[2] and b[2] - a[2] <= lag]
        if cands:
            best = max(cands, key=lambda a: a[2])
            want_asof[b[2]] = best[2]
    got_asof = {r["ts_2"]: r["ts_1"] for r in asof_pairs(d2, d1, max_lag_seconds=120).collect()}
    assert {k: v for k, v in got_asof.items()} == want_asof
