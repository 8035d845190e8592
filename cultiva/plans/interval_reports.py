"""Reports over the batch and phase interval tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.functions.labels import batch_kind, is_missing, is_production
from cultiva.functions.timecols import interval_seconds, seconds_between
from cultiva.operators.intervals import CULTIVATION, PREPARATION, batch_phase_matches, valid_interval
from cultiva.operators.runs import coalesce_runs, overlapping_pairs, split_by_month


def batch_phase_match_rows(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Every batch row with every phase of its unit starting inside it, boundaries included."""
    return batch_phase_matches(batches, phases).select(
        "batch_row_id", "unit", "batch_id", "phase_row_id", "batch_phase", "phase_start", "phase_end", "phase_duration"
    )


def production_batch_ids(batches: DataFrame) -> DataFrame:
    """Unit and batch id of every production batch row; repeated rows stay repeated."""
    return batches.where(is_production("batch_id")).select("unit", "batch_id")


def batch_phase_summary(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Per valid batch row: length, kind, summed preparation and cultivation time, phase count."""
    b = batches.where(valid_interval("start_date", "end_date"))
    m = batch_phase_matches(b, phases)
    secs = interval_seconds("phase_duration").cast("long")
    good = valid_interval("phase_start", "phase_end")
    per = m.groupBy("batch_row_id").agg(
        F.sum(F.when(good & (F.col("batch_phase") == PREPARATION), secs)).alias("p"),
        F.sum(F.when(good & (F.col("batch_phase") == CULTIVATION), secs)).alias("c"),
        F.count(F.lit(1)).alias("k"),
    )
    out = b.join(per, b["id"] == per["batch_row_id"], "left")
    return out.select(
        "id",
        "unit",
        "batch_id",
        batch_kind("batch_id").alias("kind"),
        interval_seconds(F.col("end_date") - F.col("start_date")).cast("long").alias("batch_seconds"),
        F.coalesce("p", F.lit(0)).cast("long").alias("prep_seconds"),
        F.coalesce("c", F.lit(0)).cast("long").alias("cult_seconds"),
        F.coalesce("k", F.lit(0)).cast("long").alias("n_phases"),
    )


def coalesce_unit_runs(batches: DataFrame) -> DataFrame:
    """Each unit's touching or overlapping non-idle batch rows merged into occupied runs."""
    b = batches.where(valid_interval("start_date", "end_date") & ~is_missing("batch_id"))
    return coalesce_runs(b, ["unit"], "start_date", "end_date").select("unit", "run_start", "run_end", "n_rows")


def orphan_phases(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Phase rows that start in no valid batch row of their unit."""
    matched = batch_phase_matches(batches, phases).select(F.col("phase_row_id").alias("id"))
    out = phases.join(matched, "id", "left_anti")
    return out.select(
        "id",
        "unit",
        "start_date",
        "end_date",
        "batch_phase",
        F.when(F.col("start_date").isNull(), F.lit("null_start")).otherwise(F.lit("no_batch")).alias("reason"),
    )


def phases_outlasting_batch(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Batch-phase matches where the phase ends after its batch, with the overrun in whole seconds."""
    m = batch_phase_matches(batches, phases).where(
        F.col("phase_end").isNotNull() & F.col("batch_end").isNotNull() & (F.col("phase_end") > F.col("batch_end"))
    )
    return m.select(
        "batch_row_id",
        "phase_row_id",
        "unit",
        "batch_id",
        "batch_phase",
        F.floor(interval_seconds(F.col("phase_end") - F.col("batch_end"))).cast("long").alias("overrun_seconds"),
    )


def overlapping_batches(batches: DataFrame) -> DataFrame:
    """Pairs of batch rows on one unit overlapping by more than a shared instant."""
    p = overlapping_pairs(batches, key="unit", id_col="id", start="start_date", end="end_date", payload=["batch_id"])
    ov = F.least("end_date_a", "end_date_b") - F.greatest("start_date_a", "start_date_b")
    same = (
        (F.col("start_date_a") == F.col("start_date_b"))
        & (F.col("end_date_a") == F.col("end_date_b"))
        & F.col("batch_id_a").eqNullSafe(F.col("batch_id_b"))
    )
    return p.select(
        "unit",
        F.col("id_a"),
        F.col("id_b"),
        F.floor(interval_seconds(ov)).cast("long").alias("overlap_seconds"),
        same.alias("same_row"),
    )


def unit_utilization_monthly(batches: DataFrame) -> DataFrame:
    """Hours per unit, calendar month and kind (production, test, idle); repeated rows count once."""
    b = (
        batches.where(
            F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") < F.col("end_date"))
        )
        .select("unit", "start_date", "end_date", "batch_id")
        .distinct()
    )
    pieces = split_by_month(b, "start_date", "end_date")
    return pieces.groupBy("unit", "month", batch_kind("batch_id").alias("kind")).agg(
        F.sum(seconds_between("piece_start", "piece_end") / 3600.0).alias("hours")
    )


def batch_kind_counts(batches: DataFrame) -> DataFrame:
    """Per unit: production, test and idle row counts and distinct production ids."""
    k = batch_kind("batch_id")
    return batches.groupBy("unit").agg(
        F.count(F.when(k == "production", 1)).alias("n_production"),
        F.count(F.when(k == "test", 1)).alias("n_test"),
        F.count(F.when(k == "idle", 1)).alias("n_idle"),
        F.count_distinct(F.when(k == "production", F.col("batch_id"))).alias("n_production_ids"),
    )


def unit_state_timeline(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """What every unit was doing over time: idle rows, and the phases of test and production batches.

    One row per valid idle batch row (state 'idle'), and one per phase
    matched to a valid test or production batch row, clipped to that batch
    (state is the phase label; kind tells test from production).  Phases
    with a missing or reversed bound, or clipped to nothing, are left out.
    ``seconds`` is the length of the row.  Ordered by unit and start, the
    rows draw the unit's occupancy chart.
    """
    valid = batches.where(valid_interval("start_date", "end_date"))
    kind = batch_kind("batch_id")
    idle = valid.where(kind == "idle").select(
        "unit",
        F.col("start_date").alias("start"),
        F.col("end_date").alias("end"),
        F.lit("idle").alias("state"),
        F.lit("idle").alias("kind"),
        F.col("id").alias("batch_row_id"),
        F.lit(None).cast("long").alias("phase_row_id"),
        "batch_id",
    )
    m = batch_phase_matches(valid.where(kind != "idle"), phases).where(valid_interval("phase_start", "phase_end"))
    clipped = m.select(
        "unit",
        F.greatest("phase_start", "batch_start").alias("start"),
        F.least("phase_end", "batch_end").alias("end"),
        F.col("batch_phase").alias("state"),
        batch_kind("batch_id").alias("kind"),
        "batch_row_id",
        "phase_row_id",
        "batch_id",
    ).where(F.col("end") > F.col("start"))
    out = idle.unionByName(clipped)
    return out.withColumn("seconds", seconds_between("start", "end"))
