"""Control charts from batch to batch: signals when a product's process jumps or drifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.operators.intervals import current_in_phases
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.numbering import sequential_ids
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.phases import cultivation_spans

CHART = ["product", "sensor"]
#: Each rule: its number, the distance from the centre in sigma, and how many of the points before must be that far out too.
RULES = ((1, 3, 0, 0), (2, 2, 1, 2), (3, 1, 3, 4), (4, 0, 7, 7))
LOOK_BACK = max(of for *_, of in RULES)
#: Mean distance of two neighbouring values of a normal process, in standard deviations.
STEP_PER_SIGMA = 1.128
MAX_CHARTS = 1_000_000


def process_points(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Mean of each sensor over each production cultivation, without NaN and fault values.

    Columns: ``product`` (first two characters of the batch id), ``sensor, unit, batch_id, phase_start, mean_value``.
    """
    inside = current_in_phases(readings.select("unit", "sensor", "ts", "value", "loaded_at"), cultivation_spans(batches, phases))
    clean = inside.where(~F.isnan("value") & (F.col("value") != FAULT_VALUE))
    means = clean.groupBy("sensor", "unit", "batch_id", "phase_start").agg(F.avg("value").alias("mean_value"))
    return means.select(F.substring("batch_id", 1, 2).alias("product"), "*")


def chart_signals(points: DataFrame, stretch_rows: int = 100_000) -> DataFrame:
    """One row for each point and rule that it meets, with the chart's centre and sigma.

    A chart holds the points of one product and sensor in time order.  Rule 1: a point is over 3 sigma from the centre.  Rule 2: so are
    it and one of the two before it at 2 sigma.  Rule 3: it and three of the four before it at 1 sigma.  Rule 4: it and the
    seven before it lie on one side.  All points of a rule lie on the same side.  A chart without any spread gives no rows.

    A long chart is cut into stretches of ``stretch_rows`` points, each led in by the last points before it, so no task
    holds a whole chart.
    """
    numbered = sequential_ids(points, [*CHART, "phase_start", "unit", "batch_id"], 0, "place")
    own = numbered.withColumns({"stretch": F.floor(F.col("place") / stretch_rows), "own": F.lit(True)})
    lead_in = own.where(F.col("place") % stretch_rows >= stretch_rows - LOOK_BACK).withColumns(
        {"stretch": F.col("stretch") + 1, "own": F.lit(False)}
    )
    in_order = Window.partitionBy(*CHART, "stretch").orderBy("place")
    rows = own.unionByName(lead_in).withColumn("step", F.abs(F.col("mean_value") - F.lag("mean_value").over(in_order)))
    charts = (
        rows.where("own")
        .groupBy(*CHART)
        .agg(F.avg("mean_value").alias("centre"), (F.avg("step") / STEP_PER_SIGMA).alias("sigma"))
        .where("sigma > 0")
    )
    rows = rows.join(broadcast_if_small(charts, MAX_CHARTS), CHART)

    def met(side: int, sigmas: int, least: int, of: int) -> Column:
        beyond = (F.col("mean_value") - F.col("centre")) * side > F.col("sigma") * sigmas
        if not of:
            return beyond
        before = F.count(F.when(beyond, 1)).over(in_order.rowsBetween(-of, -1))
        return beyond & (before >= least)

    signals = F.array(*[F.when(met(1, *rule) | met(-1, *rule), number) for number, *rule in RULES])
    return (
        rows.withColumn("rules", signals)
        .where("own")
        .withColumn("rule", F.explode(F.array_compact("rules")))
        .select("product", "sensor", "unit", "batch_id", "phase_start", "rule", "mean_value", "centre", "sigma")
    )


def control_chart_signals(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Control chart signals of every product and sensor over its production cultivations."""
    return chart_signals(process_points(readings, batches, phases))
