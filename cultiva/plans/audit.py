"""One record per production batch for auditors: its phases, the loads behind its readings, outages and bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.labels import is_production
from cultiva.functions.timecols import time_bin
from cultiva.operators.current import tasks_for
from cultiva.operators.intervals import batch_phase_matches, interval_extent, near_intervals, range_join, valid_interval
from cultiva.operators.runs import coalesce_runs
from cultiva.operators.timeseries import DAY
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.readings_reports import reading_gaps

BATCH = ["unit", "batch_id"]


def _sorted_list(*fields: str):
    return F.sort_array(F.collect_list(F.struct(*fields)))


def batch_loads(readings: DataFrame, spans: DataFrame) -> DataFrame:
    """``loads`` and ``sensors`` of each batch, from one pass over the readings in its ``run_start`` to ``run_end``."""
    bounds = {"ts": "ts", "start": "run_start", "end": "run_end"}
    extent = interval_extent(spans, start="run_start", end="run_end")
    stored = readings.select("unit", "sensor", "ts", "value", "source_file", "loaded_at")
    key = ["unit", "sensor", "ts"]
    near = near_intervals(stored, spans, extent, **bounds).repartition(*filter(None, [tasks_for(readings)]), *key)
    # Of rows written twice by one load only the last has another load, or nothing, behind it.
    later = F.lead(F.struct("loaded_at")).over(Window.partitionBy(*key).orderBy("loaded_at"))
    once = near.withColumn("later", later).where(F.col("later").isNull() | ~F.col("later.loaded_at").eqNullSafe(F.col("loaded_at")))
    current = F.col("later").isNull()
    bad = F.isnan("value") | (F.col("value") == FAULT_VALUE)
    per_load = (
        range_join(once, spans, **bounds, extent=extent)
        .groupBy(*BATCH, "sensor", "source_file", "loaded_at")
        .agg(
            F.count("*").alias("n_readings"),
            F.count(F.when(current, 1)).alias("n_current"),
            F.count(F.when(current & bad, 1)).alias("n_bad"),
        )
    )
    by_load, by_sensor = [*BATCH, "source_file", "loaded_at"], [*BATCH, "sensor"]
    totals = per_load.groupingSets([by_load, by_sensor], *BATCH, "sensor", "source_file", "loaded_at").agg(
        F.grouping("sensor").alias("is_load"), *[F.sum(n).alias(n) for n in ("n_readings", "n_current", "n_bad")]
    )
    load = F.when(F.col("is_load") == 1, F.struct("source_file", "loaded_at", "n_readings", "n_current"))
    sensor = F.when(F.col("is_load") == 0, F.struct("sensor", "n_current", "n_bad"))
    return totals.groupBy(*BATCH).agg(
        F.sort_array(F.collect_list(load)).alias("loads"), F.sort_array(F.collect_list(sensor)).alias("sensors")
    )


def batch_outages(gaps: DataFrame, spans: DataFrame) -> DataFrame:
    """``outages`` of each batch: the unit's gaps that overlap it, not clipped.

    Both sides are joined on the days they touch; a pair counts on the first day that they share.
    """

    def by_day(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn("day", F.explode(F.sequence(time_bin(start, DAY), time_bin(end, DAY))))

    pairs = by_day(gaps, "gap_start", "gap_end").join(by_day(spans, "run_start", "run_end"), ["unit", "day"])
    overlap = (F.col("gap_start") < F.col("run_end")) & (F.col("gap_end") > F.col("run_start"))
    first_shared = time_bin(F.greatest("gap_start", "run_start"), DAY)
    # A gap can reach over several stretches of one batch.
    found = pairs.where(overlap & (F.col("day") == first_shared)).select(*BATCH, "sensor", "gap_start", "gap_end").distinct()
    return found.groupBy(*BATCH).agg(_sorted_list("sensor", "gap_start", "gap_end").alias("outages"))


def batch_audit_record(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Per production batch with valid bounds: ``phases, loads, sensors, outages``, each a sorted list.

    ``loads`` tells for each file and load how many of its readings lie in the batch and how many of them no later load replaced.
    ``sensors`` counts each sensor's readings and those whose current value is NaN or a fault.  ``outages`` are gaps of over five minutes.
    Lists are empty when there is nothing; repeated rows change nothing.
    """
    rows = batches.where(is_production("batch_id") & valid_interval("start_date", "end_date"))
    spans = coalesce_runs(rows, BATCH, "start_date", "end_date").select(*BATCH, "run_start", "run_end")
    labels = batch_phase_matches(rows, phases).select(*BATCH, "phase_start", "phase_end", "batch_phase").distinct()
    parts = [
        labels.groupBy(*BATCH).agg(_sorted_list("phase_start", "phase_end", "batch_phase").alias("phases")),
        batch_loads(readings, spans),
        batch_outages(reading_gaps(readings), spans),
    ]
    record = rows.select(*BATCH).distinct()
    for part in parts:
        record = record.join(part, BATCH, "left")
    return record.select(*BATCH, *[F.coalesce(c, F.array()).alias(c) for c in ("phases", "loads", "sensors", "outages")])
