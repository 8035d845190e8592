"""Excursions from the product's normal range and phases recognised from the sensors, on rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cultiva.operators import current
from cultiva.plans.differences import difference_rows
from cultiva.plans.excursions import golden_profile_excursions
from cultiva.plans.phases import phase_readings
from cultiva.plans.recognition import phase_recognition_model
from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA, READINGS_SCHEMA, SENSOR_MAP_SCHEMA
from tests.landed_data import SENSOR_MAP

START = dt.datetime(2024, 6, 1)
MINUTE = dt.timedelta(minutes=1)
LOADED = dt.datetime(2024, 7, 1)


def test_excursions_by_hand(spark):
    # Five batches hold 1 to 5 in every minute (mean 3, standard deviation 1.5811); the sixth leaves their range twice.
    odd_one = {0: 3.0, 1: 8.0, 2: 10.0, 3: 3.0, 5: -2.0, 6: math.nan, 7: -9999.0, 8: 100.0}
    values = [{m: float(k) for m in range(8)} for k in range(1, 6)] + [odd_one]
    rows, batches, phases = [], [], []
    for k, series in enumerate(values):
        unit = f"U{k}"
        for n in (0, 10):  # interval rows loaded twice repeat no reading
            batches.append((k + n, unit, START, START + 60 * MINUTE, f"KA{k}"))
            phases.append((k + n, unit, START, START + (20 + n) * MINUTE, "cultivation"))
        rows += [(unit, "temp1", START + m * MINUTE, v, "made.tsv", LOADED) for m, v in series.items()]
    rows.append(("U5", "temp1", START + MINUTE + MINUTE / 2, 9.0, "made.tsv", LOADED))  # minute 1 has the mean 8.5
    rows.append(("U5", "temp2", START, 50.0, "made.tsv", LOADED))  # no other curve
    tables = [spark.createDataFrame(r, s) for r, s in ((rows, READINGS_SCHEMA), (batches, BATCH_INFO_SCHEMA), (phases, BATCH_PHASE_SCHEMA))]
    spread = math.sqrt(2.5)
    got = [(r["unit"], r["batch_id"], r["sensor"], r["first_min"], r["last_min"], r["peak_z"]) for r in golden_profile_excursions(*tables).collect()]
    assert sorted(got) == [
        ("U5", "KA5", "temp1", 1, 2, pytest.approx(7 / spread)),
        ("U5", "KA5", "temp1", 5, 5, pytest.approx(-5 / spread)),
    ]


def test_equal_curves_have_no_range(spark):
    rows = [(f"U{k}", "ph1", START, 7.1 if k else 9.3, "made.tsv", LOADED) for k in range(9)]
    batches = [(k, f"U{k}", START, START + MINUTE, f"KA{k}") for k in range(9)]
    phases = [(k, f"U{k}", START, START + MINUTE, "cultivation") for k in range(9)]
    tables = [spark.createDataFrame(r, s) for r, s in ((rows, READINGS_SCHEMA), (batches, BATCH_INFO_SCHEMA), (phases, BATCH_PHASE_SCHEMA))]
    assert golden_profile_excursions(*tables).isEmpty()


@pytest.fixture(scope="module")
def plant(spark):
    """Four units with an idle hour, half an hour of warming up and three hours of cultivation."""
    rng = random.Random(4)
    rows, batches, phases = [], [], []
    for k in range(4):
        unit = f"U{k}"
        for m in range(270):
            temp, ph = (21, 7.25) if m < 60 else (21 + (m - 60) / 2, 7.1) if m < 90 else (36, 6.8)
            rows += [
                (unit, "temp1", START + m * MINUTE, temp + rng.gauss(0, 0.1), "made.tsv", LOADED),
                (unit, "ph1", START + m * MINUTE, ph + rng.gauss(0, 0.01), "made.tsv", LOADED),
            ]
        batches += [(2 * k, unit, START, START + 59 * MINUTE, "nan"), (2 * k + 1, unit, START + 60 * MINUTE, START + 269 * MINUTE, f"KA{k}")]
        phases += [
            (2 * k, unit, START + 60 * MINUTE, START + 89 * MINUTE, "preperation"),
            (2 * k + 1, unit, START + 90 * MINUTE, START + 269 * MINUTE, "cultivation"),
        ]
    return rows, batches, phases


def _predicted(spark, rows, batches, phases):
    found = phase_recognition_model(
        spark.createDataFrame(rows, READINGS_SCHEMA),
        spark.createDataFrame(batches, BATCH_INFO_SCHEMA),
        spark.createDataFrame(phases, BATCH_PHASE_SCHEMA),
        spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA),
    )
    return {(r["unit"], (r["minute"] - START) // MINUTE): r["predicted_phase"] for r in found.collect()}


def test_phases_are_recognised_without_the_unit_s_own_records(spark, plant):
    rows, batches, phases = plant
    found = _predicted(spark, rows, batches, phases)
    truth = {key: "idle" if key[1] < 60 else "preperation" if key[1] < 90 else "cultivation" for key in found}
    assert len(found) == 4 * 270
    for label in ("idle", "preperation", "cultivation"):
        right = [found[key] == label for key, t in truth.items() if t == label]
        assert sum(right) >= 0.9 * len(right), label

    # Wrong and missing records of one unit change the others' models only.
    turned = [(i, u, s, e, "cultivation" if u == "U2" else p) for i, u, s, e, p in phases]
    again = _predicted(spark, rows, [b for b in batches if b[1] != "U2"], turned)
    assert {k: v for k, v in again.items() if k[0] == "U2"} == {k: v for k, v in found.items() if k[0] == "U2"}


def test_recognition_on_stored_tables(spark, data_root):
    from cultiva import jobs
    from cultiva.plans.recognition import recorded_labels
    from cultiva.sources.tables import read_batches, read_phases

    folder = str(data_root / "sf0.01")
    truth = recorded_labels(read_batches(spark, folder), read_phases(spark, folder)).withColumnRenamed("unit", "u")
    found = jobs.phase_recognition_model(spark, folder)
    inside = (F.col("unit") == F.col("u")) & F.col("minute").between(F.col("from_minute"), F.col("to_minute"))
    right = F.avg((F.col("label") == F.col("predicted_phase")).cast("int"))
    scores = {r[0]: r[1] for r in found.join(truth, inside).rollup("label").agg(right).collect()}
    assert scores.pop(None) >= 0.9
    assert len(scores) == 3 and min(scores.values()) >= 0.8


@pytest.mark.parametrize("job", [difference_rows, phase_readings])
def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 100)
    at = "timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, {})"
    readings = spark.range(2000).selectExpr(
        "'U1' unit", "if(id % 2 = 0, 'temp1', 'temp2') sensor", at.format("id * 30") + " ts", "20.0D value", "'f' source_file", at.format("0") + " loaded_at"
    )
    span = ["'U1' unit", at.format("0") + " start_date", at.format("90000") + " end_date"]
    batches = spark.range(1).selectExpr("id", *span, "'KA1' batch_id")
    phases = spark.range(1).selectExpr("id", *span, "'cultivation' batch_phase")
    plan = job(readings, batches, phases)._jdf.queryExecution().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert job(readings, batches, phases).count() == (999 if job is difference_rows else 2000)
