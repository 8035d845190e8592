"""Statistics over readings inside production cultivation phases, per batch-phase match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import interval_seconds, seconds_between
from cultiva.operators.timeseries import with_next
from cultiva.plans.phases import SENSORS, phase_readings

FAULT_VALUE = -9999.0
GROUP = ["batch_row_id", "phase_row_id", "sensor"]


def time_weighted_batch_means(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Time-weighted mean of each sensor per phase match: a reading holds until the next, the last until the phase end."""
    rip = phase_readings(readings, batches, phases, sensors=SENSORS).where(~F.isnan("value"))
    nx = with_next(rip, GROUP, "ts", carry=())
    until = F.coalesce(F.col("next_ts"), F.col("phase_end"))
    wgt = seconds_between("ts", until)
    g = nx.groupBy(*GROUP, "unit", "batch_id").agg(
        F.sum(F.col("value") * wgt).alias("_vw"), F.sum(wgt).alias("covered_seconds")
    )
    return g.select(
        "batch_row_id",
        "phase_row_id",
        "unit",
        "batch_id",
        "sensor",
        F.when(F.col("covered_seconds") != 0, F.col("_vw") / F.col("covered_seconds")).alias("twa"),
        "covered_seconds",
    )


def outlier_readings(readings: DataFrame, batches: DataFrame, phases: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from their phase match and sensor mean."""
    rip = phase_readings(readings, batches, phases, sensors=None).where(~F.isnan("value"))
    w = Window.partitionBy(*GROUP)
    d = rip.withColumn("_m", F.avg("value").over(w)).withColumn("_s", F.stddev_samp("value").over(w))
    z = (F.col("value") - F.col("_m")) / F.col("_s")
    return d.where((F.col("_s") > 0) & (F.abs(F.col("value") - F.col("_m")) > k * F.col("_s"))).select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "sensor", "ts", "value", z.alias("z")
    )


def golden_batch_profile(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Per product code, sensor and minute since cultivation start: mean and spread over batches."""
    rip = phase_readings(readings, batches, phases, sensors=None).where(
        ~F.isnan("value") & (F.col("value") != FAULT_VALUE)
    )
    off = F.floor(interval_seconds(F.col("ts") - F.col("phase_start")) / 60).cast("long")
    per_phase = rip.groupBy(*GROUP, F.substring("batch_id", 1, 2).alias("product"), off.alias("offset_min")).agg(
        F.avg("value").alias("_v")
    )
    return per_phase.groupBy("product", "sensor", "offset_min").agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("_v").alias("mean_value"), F.stddev_samp("_v").alias("std_value")
    )


def approx_batch_medians(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median of each sensor per phase match, with the exact count."""
    rip = phase_readings(readings, batches, phases, sensors=None).where(~F.isnan("value"))
    return rip.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median_value")
    )
