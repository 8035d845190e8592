"""Approximate and sampled queries against exact computations within their stated tolerances."""

import math
from collections import defaultdict

from cultiva import jobs
from cultiva.plans.phases import phase_readings
from cultiva.sources.tables import read_batches, read_phases, read_readings


def _rank_ok(values, v, q, slack):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_approx_difference_quantiles_within_rank_tolerance(spark, data_root):
    folder = str(data_root / "sf0.01")
    from cultiva.plans.differences import difference_rows

    d = difference_rows(read_readings(spark, folder), read_batches(spark, folder), read_phases(spark, folder))
    vals = defaultdict(list)
    for r in d.collect():
        if r["difference"] == r["difference"]:
            vals[(r["unit"], r["batch_id"], r["sensor_type"])].append(abs(r["difference"]))
    got = jobs.approx_difference_quantiles(spark, folder).collect()
    assert len(got) == len(vals)
    for r in got:
        v = vals[(r["unit"], r["batch_id"], r["sensor_type"])]
        assert r["n"] == len(v)
        assert _rank_ok(v, r["p50"], 0.5, 0.01 * len(v))
        assert _rank_ok(v, r["p95"], 0.95, 0.01 * len(v))


def test_approx_batch_medians_within_rank_tolerance(spark, data_root):
    folder = str(data_root / "sf0.01")
    rip = phase_readings(read_readings(spark, folder), read_batches(spark, folder), read_phases(spark, folder), sensors=None)
    vals = defaultdict(list)
    for r in rip.collect():
        if r["value"] == r["value"]:
            vals[(r["batch_row_id"], r["phase_row_id"], r["sensor"])].append(r["value"])
    got = jobs.approx_batch_medians(spark, folder).collect()
    assert len(got) == len(vals)
    for r in got:
        v = vals[(r["batch_row_id"], r["phase_row_id"], r["sensor"])]
        assert r["n"] == len(v)
        assert _rank_ok(v, r["median_value"], 0.5, 0.005 * len(v) + 1)


def test_approx_distinct_minutes_close_to_exact(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = defaultdict(set)
    for r in read_readings(spark, folder).select("unit", "sensor", "ts").collect():
        exact[(r["unit"], r["sensor"])].add(r["ts"].replace(second=0, microsecond=0))
    got = jobs.approx_distinct_minutes(spark, folder).collect()
    assert len(got) == len(exact)
    errs = [abs(r["n_minutes"] - len(exact[(r["unit"], r["sensor"])])) / len(exact[(r["unit"], r["sensor"])]) for r in got]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_stratified_sample_size_and_reproducibility(spark, data_root):
    folder = str(data_root / "sf0.01")
    from cultiva.operators.current import full_current_readings

    cur = full_current_readings(read_readings(spark, folder))
    n = dict(((r["unit"], r["sensor"]), r["count"]) for r in cur.groupBy("unit", "sensor").count().collect())
    for seed in (42, 1):
        kept = jobs.stratified_reading_sample(spark, folder, 0.01, seed).groupBy("unit", "sensor").count().collect()
        kept = {(r["unit"], r["sensor"]): r["count"] for r in kept}
        assert all(abs(kept.get(key, 0) - 0.01 * total) <= 1 for key, total in n.items())
    s1 = jobs.stratified_reading_sample(spark, folder, 0.01, 7)
    rows = s1.collect()
    k = defaultdict(int)
    for r in rows:
        k[(r["unit"], r["sensor"])] += 1
    for key, total in n.items():
        assert abs(k[key] - 0.01 * total) <= 1
    again = jobs.stratified_reading_sample(spark, folder, 0.01, 7).repartition(3)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    assert s1.join(cur, ["unit", "sensor", "ts", "value", "source_file", "loaded_at"], "left_anti").count() == 0
