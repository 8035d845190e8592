"""Tables that keep what happened: a clean row per unit and minute, and every state that the batch summary has had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.labels import normalize_missing
from cultiva.functions.timecols import nearest_minute, seconds_between
from cultiva.operators.alignment import SENSOR_MAP_MAX_ROWS, SENSOR_TYPES
from cultiva.operators.current import current_readings, tasks_for
from cultiva.operators.intervals import interval_extent, near_intervals, range_join
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.timeline import add_in_force, in_force
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.phases import SENSORS, production_cultivation


def minute_values(readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Per unit and nearest minute, the mean over the probes of each type, and how many probes are behind it.

    Only current readings count, without NaN and fault values.  A probe with several readings in a minute counts once,
    with their mean.  The readings are shuffled once, on (unit, minute).
    """
    types = broadcast_if_small(sensor_map.select("sensor", "sensor_type").distinct(), SENSOR_MAP_MAX_ROWS)
    current = current_readings(readings.withColumn("minute", nearest_minute("ts")), cluster_by=["unit", "minute"], tasks=tasks_for(readings))
    clean = current.where(~F.isnan("value") & (F.col("value") != FAULT_VALUE))
    probes = clean.groupBy("unit", "minute", "sensor").agg(F.avg("value").alias("value")).join(types, "sensor", "left")
    values = []
    for t in SENSOR_TYPES:
        own = F.when(F.col("sensor_type") == t, F.col("value"))
        values += [F.avg(own).alias(t), F.count(own).alias(f"n_{t}")]
    return probes.groupBy("unit", "minute").agg(*values)


def process_history_table(readings: DataFrame, batches: DataFrame, phases: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """One row per unit and minute with readings: merged probes, and the batch and phase then running.

    Where batch or phase rows overlap, the one that started last counts, then the lowest id.
    """
    running = in_force(
        batch=batches.select("id", "unit", "start_date", "end_date", "batch_id"),
        phase=phases.select("id", "unit", "start_date", "end_date", "batch_phase"),
    )
    rows = add_in_force(minute_values(readings, sensor_map), running)
    return rows.select(
        "unit",
        "minute",
        "temp",
        "n_temp",
        "ph",
        "n_ph",
        normalize_missing(F.col("batch.batch_id")).alias("batch_id"),
        F.col("phase.batch_phase").alias("phase"),
        F.col("phase.start_date").alias("phase_start"),
        F.floor(seconds_between(F.col("phase.start_date"), F.col("minute")) / 60).cast("long").alias("phase_minute"),
    )


def _value_changes(readings: DataFrame) -> DataFrame:
    """Stored readings that were new or had another value than the load before: ``old_value`` is NULL for new ones."""
    loads = Window.partitionBy("unit", "sensor", "ts").orderBy("loaded_at")
    return readings.withColumn("old_value", F.lag("value").over(loads)).where(~F.col("value").eqNullSafe(F.col("old_value")))


def summary_revision_history(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Every state that the batch summary has had, with the load that brought it and how long it held.

    Each load adds the values it brought to running totals of the summary row and takes back those it
    replaced, so all states come from one pass over the readings.  A load that changes nothing makes no revision, and a
    row exists once all four sensors have readings.
    """
    summary_row = ["unit", "batch_id", "batch_duration"]
    spans = (
        production_cultivation(batches, phases)
        .groupBy("unit", "batch_id", (F.col("phase_end") - F.col("phase_start")).alias("batch_duration"), "phase_start", "phase_end")
        .agg(F.count("*").alias("times"))
    )
    # Phases of one row have one length.  A reading that lies in several of them is counted as one in the first.
    before = F.lag("phase_end").over(Window.partitionBy(*summary_row).orderBy("phase_start"))
    spans = spans.withColumn("earlier_end", before)
    extent = interval_extent(spans, start="phase_start", end="phase_end")
    stored = readings.where(F.col("sensor").isin(*SENSORS)).select("unit", "sensor", "ts", "value", "loaded_at")
    changes = _value_changes(near_intervals(stored, spans, extent, ts="ts", start="phase_start", end="phase_end"))
    behind = range_join(changes, spans, ts="ts", start="phase_start", end="phase_end", extent=extent)

    def number(c: str) -> Column:
        return F.when(F.col(c).isNull() | F.isnan(c), 0.0).otherwise(F.col(c))

    def is_nan(c: str) -> Column:
        return F.coalesce(F.isnan(c).cast("long"), F.lit(0))

    new = F.col("old_value").isNull()
    once = F.col("earlier_end").isNull() | (F.col("ts") > F.col("earlier_end"))
    steps = [F.count(F.when(new & once, 1)).alias("n_added"), F.count(F.when(~new & once, 1)).alias("n_changed")]
    for s in SENSORS:
        times = F.when(F.col("sensor") == s, F.col("times")).otherwise(0)
        steps += [
            F.sum(F.when(new, times).otherwise(0)).alias(f"n_{s}"),
            F.sum(times * (is_nan("value") - is_nan("old_value"))).alias(f"nan_{s}"),
            F.sum(times * (number("value") - number("old_value"))).alias(f"sum_{s}"),
        ]
    loads = behind.groupBy(*summary_row, F.col("loaded_at").alias("valid_from")).agg(*steps)
    in_time = Window.partitionBy(*summary_row).orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = loads.withColumns({f"{k}_{s}": F.sum(f"{k}_{s}").over(so_far) for s in SENSORS for k in ("n", "nan", "sum")})
    exists = reduce(Column.__and__, [F.col(f"n_{s}") > 0 for s in SENSORS])
    means = [F.when(F.col(f"nan_{s}") > 0, F.lit(float("nan"))).otherwise(F.col(f"sum_{s}") / F.col(f"n_{s}")).alias(f"avg_{s}") for s in SENSORS]
    return totals.where(exists).select(
        *summary_row,
        F.row_number().over(in_time).alias("revision"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "n_added",
        "n_changed",
        *means,
    )
