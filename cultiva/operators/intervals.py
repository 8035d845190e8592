"""Interval joins: batches with phases, phases with readings.

Spark has no range-join strategy: a bare ``BETWEEN`` join plans as a
nested-loop or Cartesian product, costing points x intervals.  The binned
range join rewrites it as an equi-join:

1. Each point gets one fixed-width time bin.
2. Each valid interval (both bounds, start <= end) is expanded to every bin
   it touches with ``explode(sequence(lo, hi))``.
3. The two sides are equi-joined on the grouping keys plus the bin, with the
   closed ``BETWEEN`` kept as the residual condition.

A point has exactly one bin, so no pair is produced twice and overlapping
intervals still work.  Join keys are (unit, bin), so a unit holding a large
share of the rows is spread over many keys.

Intervals spanning more than ``max_bins`` bins (a far-future end date, say)
would explode into huge numbers of rows; they are expanded into bins
``max_bins`` times as wide and joined on those, in the same way.

The expanded interval side is broadcast only when a count of its rows is at
most ``broadcast_rows``; otherwise both sides are shuffled on (unit, bin).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.functions.labels import is_production
from cultiva.functions.timecols import EPOCH, time_bin, whole_seconds

DEFAULT_BIN_SECONDS = 3600
DEFAULT_MAX_BINS = 24 * 366
DEFAULT_BROADCAST_ROWS = 2_000_000

CULTIVATION = "cultivation"
PREPARATION = "preperation"


def valid_interval(start: str | Column, end: str | Column) -> Column:
    """Both bounds present and start <= end; anything else contains nothing."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return s.isNotNull() & e.isNotNull() & (s <= e)


def _expand_ready(intervals: DataFrame, start: str, end: str, w: int) -> DataFrame:
    return (
        intervals.where(valid_interval(start, end))
        .withColumn("_lo", time_bin(start, w))
        .withColumn("_hi", time_bin(end, w))
        .withColumn("_nb", F.col("_hi") - F.col("_lo") + 1)
    )


class Extent(NamedTuple):
    """Size and reach of a set of intervals: rows once expanded into bins, outer bounds, smallest and largest unit."""

    short_rows: int
    long_rows: int
    first_second: int | None
    last_second: int | None
    low_unit: str | None
    high_unit: str | None


def interval_extent(
    intervals: DataFrame,
    *,
    start: str,
    end: str,
    by: str = "unit",
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    max_bins: int = DEFAULT_MAX_BINS,
) -> Extent:
    """The extent of the valid intervals, from one small job; bounds are None when there are none."""
    iv = _expand_ready(intervals, start, end, int(bin_seconds))
    wide = int(bin_seconds) * max_bins
    wide_bins = time_bin(end, wide) - time_bin(start, wide) + 1
    row = iv.agg(
        F.coalesce(F.sum(F.when(F.col("_nb") <= max_bins, F.col("_nb"))), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("_nb") > max_bins, wide_bins)), F.lit(0)),
        F.min(whole_seconds(start)),
        F.max(whole_seconds(end)),
        F.min(by),
        F.max(by),
    ).first()
    return Extent(*row)


def near_intervals(
    points: DataFrame,
    intervals: DataFrame,
    extent: Extent,
    *,
    ts: str,
    start: str,
    end: str,
    by: str = "unit",
    pad_seconds: int = 0,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    max_bins: int = DEFAULT_MAX_BINS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Points of the time bins that the intervals touch, each widened by ``pad_seconds`` at both ends.

    A filter to run before a shuffle: every point within the padding of an
    interval stays, some of the others do too.  Whether a point stays depends
    only on its unit and time, so all stored versions of a reading share one
    fate.  The outer bounds are literals that reach the scan.  The bins are
    broadcast when ``extent`` shows that they are few, and left out otherwise.
    """
    if extent.first_second is None:
        return points.where(F.lit(False))
    pad = int(pad_seconds) + 1

    def instant(seconds: int) -> Column:
        return F.expr(f"timestamp_ntz'{EPOCH}' + make_dt_interval(0, 0, 0, {seconds})")

    out = points.where(
        F.col(by).between(F.lit(extent.low_unit), F.lit(extent.high_unit))
        & F.col(ts).between(instant(extent.first_second - pad), instant(extent.last_second + pad))
    )
    # Padding adds at most one bin at each end of an interval.
    if 3 * (extent.short_rows + extent.long_rows) > broadcast_rows:
        return out
    iv = _expand_ready(intervals, start, end, int(bin_seconds))

    def bins(rows: DataFrame, width: int, name: str) -> DataFrame:
        low, high = (F.floor(s / F.lit(float(width))).cast("long") for s in (whole_seconds(start) - pad, whole_seconds(end) + pad))
        return rows.select(by, F.explode(F.sequence(low, high)).alias(name))

    narrow, wide = int(bin_seconds), int(bin_seconds) * max_bins
    near = bins(iv.where(F.col("_nb") <= max_bins), narrow, "_near")
    out = out.withColumn("_near", time_bin(ts, narrow))
    if not extent.long_rows:
        return out.join(F.broadcast(near), [by, "_near"], "left_semi").select(*points.columns)
    far = bins(iv.where(F.col("_nb") > max_bins), wide, "_far")
    out = out.withColumn("_far", time_bin(ts, wide))
    out = out.join(F.broadcast(near.distinct().withColumn("_in_near", F.lit(True))), [by, "_near"], "left")
    out = out.join(F.broadcast(far.distinct().withColumn("_in_far", F.lit(True))), [by, "_far"], "left")
    return out.where(F.col("_in_near").isNotNull() | F.col("_in_far").isNotNull()).select(*points.columns)


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    ts: str,
    start: str,
    end: str,
    by: Sequence[str] = ("unit",),
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    max_bins: int = DEFAULT_MAX_BINS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    point_bin: str | None = None,
    extent: Extent | None = None,
) -> DataFrame:
    """Inner join of points with every interval of equal ``by`` keys with start <= ts <= end.

    Column names of the two sides must differ apart from ``by``.  When the
    points already carry their bin (computed with ``time_bin(ts,
    bin_seconds)``) pass its name as ``point_bin``; the join then keys on it
    and keeps any partitioning on (by, bin) that the points have.
    ``extent`` reuses a result of ``interval_extent``.
    """
    by = list(by)
    w = int(bin_seconds)
    bin_col = point_bin or "_bin"
    iv = _expand_ready(intervals, start, end, w)
    extent = extent or interval_extent(intervals, start=start, end=end, by=by[0], bin_seconds=w, max_bins=max_bins)

    pts = points if point_bin else points.withColumn(bin_col, time_bin(ts, w))
    inside = F.col(ts).between(F.col(start), F.col(end))

    short = (
        iv.where(F.col("_nb") <= max_bins)
        .withColumn(bin_col, F.explode(F.sequence("_lo", "_hi")))
        .drop("_lo", "_hi", "_nb")
    )
    if extent.short_rows <= broadcast_rows:
        short = F.broadcast(short)
    out = pts.join(short, on=by + [bin_col], how="inner").where(inside)
    if not point_bin:
        out = out.drop(bin_col)

    if extent.long_rows:
        wide = w * max_bins
        long = (
            iv.where(F.col("_nb") > max_bins)
            .withColumn("_wide", F.explode(F.sequence(time_bin(start, wide), time_bin(end, wide))))
            .drop("_lo", "_hi", "_nb")
        )
        if extent.long_rows <= broadcast_rows:
            long = F.broadcast(long)
        rest = pts.withColumn("_wide", time_bin(ts, wide)).join(long, on=by + ["_wide"], how="inner").where(inside)
        out = out.unionByName(rest.drop("_wide") if point_bin else rest.drop("_wide", bin_col))
    return out


def batch_phase_matches(
    batches: DataFrame,
    phases: DataFrame,
    *,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every (batch row, phase row) of one unit where the phase start lies in the batch.

    Only the phase start is tested (closed interval), so a phase outlasting
    its batch still matches, and a phase starting on a boundary shared by two
    batch rows matches both.  All batch rows count, idle and test included.
    """
    b = batches.select(
        F.col("id").alias("batch_row_id"),
        "unit",
        F.col("start_date").alias("batch_start"),
        F.col("end_date").alias("batch_end"),
        "batch_id",
    )
    p = phases.select(
        F.col("id").alias("phase_row_id"),
        "unit",
        F.col("start_date").alias("phase_start"),
        F.col("end_date").alias("phase_end"),
        "batch_phase",
    )
    j = range_join(
        p,
        b,
        ts="phase_start",
        start="batch_start",
        end="batch_end",
        by=["unit"],
        bin_seconds=bin_seconds,
        broadcast_rows=broadcast_rows,
    )
    return j.select(
        "batch_row_id",
        "unit",
        "batch_id",
        "batch_start",
        "batch_end",
        "phase_row_id",
        "batch_phase",
        "phase_start",
        "phase_end",
        (F.col("phase_end") - F.col("phase_start")).alias("phase_duration"),
    )


def production_phases(matches: DataFrame, phase: str = CULTIVATION) -> DataFrame:
    """Matches whose batch is production and whose phase label is exactly ``phase``."""
    return matches.where(is_production("batch_id") & (F.col("batch_phase") == phase))


def readings_in_phases(
    readings: DataFrame,
    phase_matches: DataFrame,
    *,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    point_bin: str | None = None,
    extent: Extent | None = None,
) -> DataFrame:
    """Each reading with every phase match of its unit that contains it (closed bounds)."""
    return range_join(
        readings,
        phase_matches,
        ts="ts",
        start="phase_start",
        end="phase_end",
        by=["unit"],
        bin_seconds=bin_seconds,
        broadcast_rows=broadcast_rows,
        point_bin=point_bin,
        extent=extent,
    )


def current_in_phases(
    readings: DataFrame,
    phase_matches: DataFrame,
    *,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Current readings (latest load per key) tagged with every phase match containing them.

    Readings far from every phase are dropped first (``near_intervals``).
    When the expanded phases are small enough to broadcast, the readings are
    deduplicated with a map-side combined aggregation and joined without a
    further shuffle.  Otherwise the readings are hash-partitioned once on
    (unit, time bin) and deduplicated inside that partitioning, which the
    sort-merge join on (unit, bin) then reuses: one shuffle of the readings
    in either case.  Large tables are dealt to more tasks (``tasks_for``).
    """
    from cultiva.operators.current import current_readings, tasks_for

    extent = interval_extent(phase_matches, start="phase_start", end="phase_end", bin_seconds=bin_seconds)
    tasks = tasks_for(readings)
    readings = near_intervals(
        readings, phase_matches, extent, ts="ts", start="phase_start", end="phase_end",
        bin_seconds=bin_seconds, broadcast_rows=broadcast_rows,
    )
    if extent.short_rows <= broadcast_rows:
        cur = current_readings(readings, tasks=tasks)
        return readings_in_phases(cur, phase_matches, bin_seconds=bin_seconds, broadcast_rows=broadcast_rows, extent=extent)
    binned = readings.withColumn("_pbin", time_bin("ts", bin_seconds))
    cur = current_readings(binned, cluster_by=["unit", "_pbin"], tasks=tasks)
    out = readings_in_phases(
        cur, phase_matches, bin_seconds=bin_seconds, broadcast_rows=broadcast_rows, point_bin="_pbin", extent=extent
    )
    return out.drop("_pbin")
