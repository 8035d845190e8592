"""Interval algebra on batch rows: chaining into runs, pairwise overlaps, calendar splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import time_bin
from cultiva.operators.intervals import DEFAULT_BIN_SECONDS, DEFAULT_MAX_BINS, valid_interval


def coalesce_runs(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Chain overlapping or touching intervals of equal keys into runs.

    Gaps-and-islands: ordered by start, a row opens a new run when its start
    lies after the greatest end seen so far.  Returns keys, run_start,
    run_end and n_rows.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(
        F.min(start).alias("run_start"), F.max(end).alias("run_end"), F.count(F.lit(1)).alias("n_rows")
    ).drop("_run")


def overlapping_pairs(
    intervals: DataFrame,
    *,
    key: str,
    id_col: str,
    start: str,
    end: str,
    payload: Sequence[str] = (),
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Pairs (a, b) of valid intervals with equal ``key``, a.id < b.id and a positive-length overlap.

    Both sides are expanded to their time bins and equi-joined on (key, bin);
    a pair is kept only in the bin holding the start of its overlap, so it
    is produced exactly once.  Pairs with an interval longer than
    ``max_bins`` bins are found in the same way, in bins that many times as wide.
    Output columns carry suffixes ``_a`` and ``_b``.
    """
    cols = [id_col, start, end, *payload]
    iv = intervals.where(valid_interval(start, end)).select(key, *cols)
    iv = iv.withColumn("_lo", time_bin(start, bin_seconds)).withColumn("_hi", time_bin(end, bin_seconds))
    short = iv.where(F.col("_hi") - F.col("_lo") < max_bins)
    long = iv.where(F.col("_hi") - F.col("_lo") >= max_bins)

    out_cols = [key, *[f"{c}_a" for c in cols], *[f"{c}_b" for c in cols]]
    cond = (
        (F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        & (F.col(f"{start}_a") < F.col(f"{end}_b"))
        & (F.col(f"{start}_b") < F.col(f"{end}_a"))
    )
    overlap_start = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))

    def side(df, sfx, width):
        bins = F.explode(F.sequence(time_bin(start, width), time_bin(end, width))).alias("_bin")
        return df.select(key, *[F.col(c).alias(f"{c}_{sfx}") for c in cols], bins)

    def pairs(a, b, width):
        j = side(a, "a", width).join(side(b, "b", width), [key, "_bin"], "inner")
        return j.where(cond & (time_bin(overlap_start, width) == F.col("_bin"))).select(*out_cols)

    wide = bin_seconds * max_bins
    return pairs(short, short, bin_seconds).unionByName(pairs(long, iv, wide)).unionByName(pairs(short, long, wide))


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def split_by_month(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row per calendar month touched by each interval, with ``month`` (a date) and the piece's bounds.

    ``piece_start``/``piece_end`` are the interval clipped to the month,
    zone-free.  Pieces of zero length are dropped.
    """
    d = intervals.withColumn("_m", F.explode(F.sequence(_month_index(F.col(start)), _month_index(F.col(end)))))
    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    d = d.withColumn("month", month)
    m0 = F.col("month").cast("timestamp_ntz")
    m1 = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    d = d.withColumn("piece_start", F.greatest(F.col(start), m0)).withColumn("piece_end", F.least(F.col(end), m1))
    return d.where(F.col("piece_end") > F.col("piece_start")).drop("_m")
