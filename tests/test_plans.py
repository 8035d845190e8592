"""Physical plan shape of the heavy queries: no Python in the hot path, no nested loops, one readings shuffle."""

import re

from cultiva.plans.differences import all_batch_differences, sensor_difference
from cultiva.plans.phases import phase_readings
from cultiva.sources.tables import read_batches, read_phases, read_readings
from tests.compare import rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, data_root):
    f = str(data_root / "sf0.001")
    return read_readings(spark, f), read_batches(spark, f), read_phases(spark, f)


def test_unbroadcast_phase_join_shuffles_readings_once(spark, data_root):
    r, b, p = _tables(spark, data_root)
    default = phase_readings(r, b, p)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wide = phase_readings(r, b, p, broadcast_rows=0)
        plan = _plan(wide)
        readings_side = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(unit" in ln and "_pbin" in ln]
        assert len(readings_side) == 2
        assert "REPARTITION_BY_COL" in " ".join(readings_side)
        assert sorted(rows_of_spark(wide)) == sorted(rows_of_spark(default))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_differences_shuffle_readings_once(spark, data_root):
    r, b, p = _tables(spark, data_root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = all_batch_differences(r, b, p)
        spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
        lines = _plan(df).splitlines()
        exchanges = [ln.strip() for ln in lines if "Exchange hashpartitioning" in ln]
        # One scan and one shuffle for each sensor, so every reading moves once.
        scans = [ln for ln in lines if "readings.parquet" in ln]
        sensors = [re.findall(r"EqualTo\(sensor,(\w+)\)", ln) for ln in scans]
        assert sorted(sensors) == [["ph1"], ["ph2"], ["temp1"], ["temp2"]]
        assert len(exchanges) == 4
        assert all("REPARTITION_BY_COL" in e and "date" in e for e in exchanges)
        want = sorted(rows_of_spark(df))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert want == sorted(rows_of_spark(all_batch_differences(r, b, p)))
