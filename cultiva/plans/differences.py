"""Disagreement between redundant sensors over production cultivation phases.

The base relation is ``difference_rows``: every channel-2 reading inside a
cultivation phase that starts in a selected batch row, paired with every
channel-1 reading of the same unit and type with the same minute label
(nearest minute by default, so :30 rounds up).  Only the channel-2 reading
must lie in the phase; its partner may be just outside.  Nothing is
deduplicated, so the pair counts are part of the result.

All reports here are single plans with the batch as a key column.  Readings
far from every selected phase are dropped before anything is shuffled; the
rest are deduplicated, tagged with phases and paired in one shuffle on
(unit, minute).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import minute_of, seconds_between
from cultiva.operators.alignment import (
    DEFAULT_SENSOR_MAP,
    SENSOR_TYPES,
    asof_pairs,
    check_types,
    minute_pairs,
    with_channels,
)
from cultiva.operators.current import current_readings, tasks_for
from cultiva.operators.intervals import Extent, interval_extent, near_intervals, readings_in_phases
from cultiva.plans.phases import production_cultivation

FAULT_VALUE = -9999.0
# Histogram bin width per sensor type.
BIN_WIDTHS = {"temp": 0.05, "ph": 0.01}


def sensor_type_of(sensor: str | Column = "sensor") -> Column:
    c = F.col(sensor) if isinstance(sensor, str) else sensor
    expr = None
    for _, name, typ, _ch in DEFAULT_SENSOR_MAP:
        expr = (F.when(c == name, F.lit(typ))) if expr is None else expr.when(c == name, F.lit(typ))
    return expr


def channel_of(sensor: str | Column = "sensor") -> Column:
    c = F.col(sensor) if isinstance(sensor, str) else sensor
    expr = None
    for _, name, _typ, ch in DEFAULT_SENSOR_MAP:
        expr = (F.when(c == name, F.lit(ch))) if expr is None else expr.when(c == name, F.lit(ch))
    return expr


def _typed_current(
    readings: DataFrame,
    types: Sequence[str] | None,
    sensor_map: DataFrame | None,
    mode: str = "nearest",
    tasks: int | None = None,
) -> DataFrame:
    """Current readings of the typed sensors with sensor_type, channel and minute label ``date``.

    The dedup is clustered on (unit, date), a function of the reading key,
    so the pairing and merging joins on (unit, date) that follow reuse this
    one shuffle of the readings, over ``tasks`` tasks when given.
    """
    if sensor_map is None:
        names = [n for _, n, t, _ in DEFAULT_SENSOR_MAP if t in types]
        r = readings.where(F.col("sensor").isin(*names))
    else:
        r = readings
    r = r.select("unit", "sensor", "ts", "value", "loaded_at").withColumn("date", minute_of("ts", mode))
    cur = current_readings(r, cluster_by=["unit", "date"], tasks=tasks)
    if sensor_map is None:
        return cur.withColumn("sensor_type", sensor_type_of()).withColumn("channel", channel_of())
    return with_channels(cur, sensor_map.where(F.col("sensor_type").isin(*types)) if types else sensor_map)


def _near_phases(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, batch_id: str | None = None, pad_seconds: int = 60
) -> tuple[DataFrame, DataFrame, Extent, int | None]:
    """Readings near the selected cultivation phases, those phases, their extent and the tasks that the readings need.

    The padding keeps partners that lie just outside a phase.
    """
    matches = production_cultivation(batches, phases, batch_id=batch_id).select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "phase_start", "phase_end"
    )
    bounds = {"start": "phase_start", "end": "phase_end"}
    extent = interval_extent(matches, **bounds)
    near = near_intervals(readings, matches, extent, ts="ts", **bounds, pad_seconds=pad_seconds)
    return near, matches, extent, tasks_for(readings)


def _phase_pairs(
    near: DataFrame,
    matches: DataFrame,
    extent: Extent,
    tasks: int | None,
    types: Sequence[str],
    mode: str = "nearest",
    sensor_map: DataFrame | None = None,
) -> DataFrame:
    typed = _typed_current(near, types, sensor_map, mode, tasks)

    def channel(number: int) -> DataFrame:
        rows = typed.where(F.col("channel") == number)
        if sensor_map is None:  # names reach the scan, channel numbers don't
            rows = rows.where(F.col("sensor").isin([n for _, n, t, c in DEFAULT_SENSOR_MAP if t in types and c == number]))
        return rows.select("unit", "date", "sensor_type", "ts", "value")

    c2 = readings_in_phases(channel(2), matches, extent=extent).select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "sensor_type", "date", "ts", "value"
    )
    return minute_pairs(c2, channel(1), mode=mode).select(
        "batch_row_id",
        "phase_row_id",
        "unit",
        "batch_id",
        "sensor_type",
        "date",
        "ts_1",
        "ts_2",
        "value_1",
        "value_2",
        "difference",
    )


def difference_rows(
    readings: DataFrame,
    batches: DataFrame,
    phases: DataFrame,
    *,
    types: Sequence[str] = SENSOR_TYPES,
    batch_id: str | None = None,
    mode: str = "nearest",
    sensor_map: DataFrame | None = None,
) -> DataFrame:
    """Channel-2 readings in cultivation phases paired with channel-1 readings by minute.

    Batch rows are the production rows, or those with exactly ``batch_id``.
    Columns: batch_row_id, phase_row_id, unit, batch_id, sensor_type, date,
    ts_1, ts_2, value_1, value_2, difference.
    """
    types = check_types(types)
    return _phase_pairs(*_near_phases(readings, batches, phases, batch_id), types, mode, sensor_map)


def sensor_difference(
    readings: DataFrame,
    batches: DataFrame,
    phases: DataFrame,
    batch_id: str = "KAPL010000",
    sensor_type: str = "temp",
) -> DataFrame:
    """Sensor 2 minus sensor 1 at each nearest minute of one batch id's cultivation phase, by date."""
    (sensor_type,) = check_types([sensor_type])
    d = difference_rows(readings, batches, phases, types=[sensor_type], batch_id=batch_id)
    return d.select(
        F.col("batch_row_id").alias("id"), "date", F.col("difference").alias(f"{sensor_type}_difference")
    ).orderBy("date")


def _both_types(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, batch_id: str | None = None, mode: str = "nearest"
) -> tuple[DataFrame, DataFrame]:
    """Temperature differences, and pH differences with their keys renamed: unit_ph, batch_id_ph."""
    chosen = _near_phases(readings, batches, phases, batch_id)
    t = _phase_pairs(*chosen, ["temp"], mode).select(
        "unit", "batch_id", "date", F.col("difference").alias("temp_difference")
    )
    p = _phase_pairs(*chosen, ["ph"], mode).select(
        F.col("unit").alias("unit_ph"), F.col("batch_id").alias("batch_id_ph"), "date", F.col("difference").alias("ph_difference")
    )
    return t, p


def merged_sensor_difference(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, batch_id: str = "KAPL010000"
) -> DataFrame:
    """Temperature and pH differences of one batch id side by side on equal minutes."""
    t, p = _both_types(readings, batches, phases, batch_id)
    return t.join(p, "date", "inner").select("batch_id", "date", "temp_difference", "ph_difference")


def all_batch_differences(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, mode: str = "nearest"
) -> DataFrame:
    """Merged temperature and pH differences of every production batch, keyed by unit and batch id.

    The pairs arrive hash-partitioned on (unit, date), so the join on those
    keys needs no shuffle.  Equal batch ids are a residual condition, written
    as a two-sided range to keep them out of the join keys.
    """
    t, p = _both_types(readings, batches, phases, mode=mode)
    same_batch = (F.col("batch_id_ph") <= F.col("batch_id")) & (F.col("batch_id_ph") >= F.col("batch_id"))
    j = t.join(p.withColumnRenamed("unit_ph", "unit"), ["unit", "date"], "inner").where(same_batch)
    return j.select("unit", "batch_id", "date", "temp_difference", "ph_difference")


def truncated_minute_differences(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """As ``all_batch_differences`` but aligning both sensors on the minute they start in."""
    return all_batch_differences(readings, batches, phases, mode="truncate")


def nearest_minute_pairs(readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Every channel-2 reading with every channel-1 reading of its unit and type in the same nearest minute."""
    typed = _typed_current(readings, None, sensor_map, tasks=tasks_for(readings))
    c2 = typed.where(F.col("channel") == 2).select("unit", "date", "sensor_type", "ts", "value")
    c1 = typed.where(F.col("channel") == 1).select("unit", "date", "sensor_type", "ts", "value")
    return minute_pairs(c2, c1).select("unit", "sensor_type", "date", "ts_1", "ts_2", "difference")


def asof_sensor_difference(
    readings: DataFrame,
    batches: DataFrame,
    phases: DataFrame,
    sensor_map: DataFrame,
    max_lag_seconds: int = 120,
) -> DataFrame:
    """Each channel-2 reading in a production cultivation phase minus the latest channel-1 reading before it."""
    near, matches, extent, tasks = _near_phases(readings, batches, phases, pad_seconds=max_lag_seconds)
    typed = with_channels(current_readings(near, tasks=tasks), sensor_map)
    c2 = readings_in_phases(
        typed.where(F.col("channel") == 2).select("unit", "sensor_type", "ts", "value"), matches, extent=extent
    ).select("batch_row_id", "phase_row_id", "unit", "batch_id", "sensor_type", "ts", "value")
    c1 = typed.where(F.col("channel") == 1).select("unit", "sensor_type", "ts", "value")
    out = asof_pairs(c2, c1, max_lag_seconds=max_lag_seconds)
    return out.select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "sensor_type", "ts_2", "ts_1", "difference"
    )


def top_disagreement_minutes(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` temperature pairs with the largest absolute difference, ranked 1 to k."""
    d = difference_rows(readings, batches, phases, types=["temp"]).where(~F.isnan("difference"))
    order = [F.abs("difference").desc(), "unit", "batch_id", "date", "difference"]
    top = d.select("unit", "batch_id", "date", "difference").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unit", "batch_id", "date", "difference")


def sensor_disagreement_summary(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Per production batch and sensor type: pair count, NaN count, mean, mean absolute and max absolute difference."""
    d = difference_rows(readings, batches, phases)
    ok = F.when(~F.isnan("difference"), F.col("difference"))
    return d.groupBy("unit", "batch_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.isnan("difference"), 1)).alias("n_nan"),
        F.avg(ok).alias("mean_difference"),
        F.avg(F.abs(ok)).alias("mean_abs_difference"),
        F.max(F.abs(ok)).alias("max_abs_difference"),
    )


def difference_histogram(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Counts of differences per unit and type in fixed-width bins (0.05 for temp, 0.01 for pH)."""
    d = difference_rows(readings, batches, phases).where(~F.isnan("difference"))
    width = F.when(F.col("sensor_type") == "temp", F.lit(BIN_WIDTHS["temp"])).otherwise(F.lit(BIN_WIDTHS["ph"]))
    b = d.select("unit", "sensor_type", F.floor(F.col("difference") / width).cast("long").alias("bin"), width.alias("w"))
    return b.groupBy("unit", "sensor_type", "bin").agg(
        (F.first("bin") * F.first("w")).alias("bin_low"), F.count(F.lit(1)).alias("n")
    )


def sensor_calibration_offsets(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Mean offset of sensor 2 against sensor 1 per unit and type, with its sample spread."""
    d = difference_rows(readings, batches, phases).where(
        ~F.isnan("difference") & (F.col("value_1") != FAULT_VALUE) & (F.col("value_2") != FAULT_VALUE)
    )
    return d.groupBy("unit", "sensor_type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("difference").alias("offset"),
        F.stddev_samp("difference").alias("spread"),
    )


def calibration_regression(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Least-squares line value2 = intercept + slope * value1 per unit and type, with r2."""
    d = difference_rows(readings, batches, phases).where(
        ~F.isnan("value_1") & ~F.isnan("value_2") & (F.col("value_1") != FAULT_VALUE) & (F.col("value_2") != FAULT_VALUE)
    )
    g = d.groupBy("unit", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("value_2", "value_1").alias("slope"),
        F.regr_intercept("value_2", "value_1").alias("intercept"),
        F.var_pop("value_1").alias("_vx"),
        F.var_pop("value_2").alias("_vy"),
        F.corr("value_1", "value_2").alias("_r"),
    )
    return g.where((F.col("n") >= 2) & (F.col("_vx") > 0)).select(
        "unit",
        "sensor_type",
        "n",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"),
    )


def sensor_pair_correlation(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Pearson correlation of sensor 1 and sensor 2 over nearest-minute pairs, per batch and type."""
    d = difference_rows(readings, batches, phases).where(~F.isnan("value_1") & ~F.isnan("value_2"))
    g = d.groupBy("unit", "batch_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("value_1", "value_2").alias("_r"),
        F.var_pop("value_1").alias("_vx"),
        F.var_pop("value_2").alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("unit", "batch_id", "sensor_type", "n", F.when(ok, F.col("_r")).alias("correlation"))


def difference_drift_trend(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Least-squares trend of the difference over time (units per hour) per batch and type; hours count from the batch's first pair."""
    d = difference_rows(readings, batches, phases).where(~F.isnan("difference"))
    first = d.groupBy("unit", "batch_id").agg(F.min("date").alias("_d0"))
    x = seconds_between(F.col("_d0"), F.col("date")) / 3600.0
    pts = d.join(first, ["unit", "batch_id"]).select(
        "unit", "batch_id", "sensor_type", x.alias("x"), F.col("difference").alias("y")
    )
    g = pts.groupBy("unit", "batch_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("_x0"),
        F.max("x").alias("_x1"),
        F.regr_slope("y", "x").alias("slope_per_hour"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return g.where(F.col("_x0") < F.col("_x1")).select("unit", "batch_id", "sensor_type", "n", "slope_per_hour", "intercept")


def approx_difference_quantiles(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of absolute differences per batch and type."""
    d = difference_rows(readings, batches, phases).where(~F.isnan("difference"))
    g = d.groupBy("unit", "batch_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.abs("difference"), [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select("unit", "batch_id", "sensor_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
