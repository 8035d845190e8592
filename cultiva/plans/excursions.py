"""Stretches in which a batch leaves the normal range of its product's other batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import interval_seconds
from cultiva.operators.intervals import current_in_phases
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.phases import cultivation_spans

CURVE = ["unit", "batch_id", "phase_start", "sensor"]
#: A spread this small against the whole position's is rounding: the other curves are equal.
ROUNDING = 1e-13


def batch_curves(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Mean per minute since the phase began, of each sensor in each production cultivation.

    Columns: ``unit, batch_id, phase_start, sensor, offset_min, value``.  NaN and fault values are left out.  Phases of one batch with
    the same start are one, as long as the longest, so repeated interval rows don't repeat readings.
    """
    inside = current_in_phases(readings.select("unit", "sensor", "ts", "value", "loaded_at"), cultivation_spans(batches, phases))
    offset = F.floor(interval_seconds(F.col("ts") - F.col("phase_start")) / 60).cast("long")
    clean = inside.where(~F.isnan("value") & (F.col("value") != FAULT_VALUE))
    return clean.groupBy(*CURVE, offset.alias("offset_min")).agg(F.avg("value").alias("value"))


def against_others(curves: DataFrame, least_others: int = 5) -> DataFrame:
    """``curves`` with ``z``: how many standard deviations a minute lies from the product's other batches then.

    The product is the first two characters of the batch id.  Mean and spread of the others come from the moments of
    the whole position with those of the own batch taken out, so no curve is paired with another.  ``z`` is NULL with fewer
    than ``least_others`` other curves, or when they are all equal.
    """
    place = Window.partitionBy("product", "sensor", "offset_min")
    own = Window.partitionBy("product", "sensor", "offset_min", "unit", "batch_id")
    moments = curves.withColumn("product", F.substring("batch_id", 1, 2)).withColumns(
        {
            f"{k}_{name}": f("value").over(w)
            for name, w in (("all", place), ("own", own))
            for k, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))
        }
    )
    rest = F.col("n_all") - F.col("n_own")
    mean = (F.col("n_all") * F.col("mean_all") - F.col("n_own") * F.col("mean_own")) / rest
    squares_all, squares_own = F.col("n_all") * F.col("var_all"), F.col("n_own") * F.col("var_own")
    squares = squares_all - squares_own - F.col("n_own") * rest / F.col("n_all") * (F.col("mean_own") - mean) * (F.col("mean_own") - mean)
    spread = F.sqrt(squares / (rest - 1))
    comparable = (rest >= least_others) & (squares > squares_all * ROUNDING)
    return moments.select(*curves.columns, F.when(comparable, (F.col("value") - mean) / spread).alias("z"))


def golden_profile_excursions(
    readings: DataFrame, batches: DataFrame, phases: DataFrame, limit: float = 3.0, least_others: int = 5
) -> DataFrame:
    """The longest runs of minutes in which a curve is more than ``limit`` standard deviations off the other batches.

    ``first_min`` and ``last_min`` count from the start of the cultivation; ``peak_z`` is the largest deviation with its sign.
    A minute that is normal, missing or not comparable ends a run.
    """
    outside = against_others(batch_curves(readings, batches, phases), least_others).where(F.abs("z") > limit)
    place = F.row_number().over(Window.partitionBy(*CURVE).orderBy("offset_min"))
    return (
        outside.withColumn("run", F.col("offset_min") - place)
        .groupBy(*CURVE, "run")
        .agg(
            F.min("offset_min").alias("first_min"),
            F.max("offset_min").alias("last_min"),
            F.max_by("z", F.struct(F.abs("z"), F.col("z"))).alias("peak_z"),
        )
        .drop("run")
    )
