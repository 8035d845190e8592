"""Which interval is in force at each minute, when intervals of a unit overlap.

Of the intervals that contain a minute, the one that started last is in force, and of those the one
with the lowest id.  ``in_force`` settles this once on the small interval tables and returns stretches that never overlap,
so a reading is joined to one row at most instead of to every interval around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.functions.timecols import time_bin, truncate_minute
from cultiva.operators.intervals import DEFAULT_BROADCAST_ROWS, interval_extent, range_join, valid_interval
from cultiva.operators.timeseries import DAY, with_next

MINUTE = "INTERVAL 1 MINUTE"
MAX_DAYS = 366


def _minutes_inside(intervals: DataFrame) -> DataFrame:
    """Valid intervals with the first and last whole minute inside their closed bounds; those without one are left out."""
    up = truncate_minute("start_date")
    first = F.when(up < F.col("start_date"), up + F.expr(MINUTE)).otherwise(up)
    rows = intervals.where(valid_interval("start_date", "end_date"))
    return rows.withColumns({"first_minute": first, "last_minute": truncate_minute("end_date")}).where("first_minute <= last_minute")


def in_force(**tables: DataFrame) -> DataFrame:
    """Stretches of minutes with the row of each table then in force.

    Each table has ``id, unit, start_date, end_date`` and more columns.  The result has ``unit, from_minute,
    to_minute`` (both inside) and a struct column for each table, NULL where none of its rows applies.  Stretches of a unit don't overlap;
    minutes without any row are in none.
    """
    rows = {name: _minutes_inside(table) for name, table in tables.items()}
    changes = reduce(
        DataFrame.unionAll,
        [r.select("unit", F.explode(F.array("first_minute", F.col("last_minute") + F.expr(MINUTE))).alias("minute")) for r in rows.values()],
    ).distinct()
    out = changes
    for name, r in rows.items():
        own = F.struct(*[c for c in tables[name].columns if c != "unit"])
        covers = range_join(
            changes,
            r.select("unit", "first_minute", "last_minute", own.alias("row")),
            ts="minute",
            start="first_minute",
            end="last_minute",
            bin_seconds=DAY,
            max_bins=MAX_DAYS,
        )
        latest = F.struct(F.col("row.start_date"), -F.col("row.id"))
        out = out.join(covers.groupBy("unit", "minute").agg(F.max_by("row", latest).alias(name)), ["unit", "minute"], "left")
    some = reduce(Column.__or__, [F.col(name).isNotNull() for name in tables])
    return (
        with_next(out, ["unit"], "minute", carry=(), bucket_seconds=MAX_DAYS * DAY)
        .where(some)
        .select("unit", F.col("minute").alias("from_minute"), (F.col("next_ts") - F.expr(MINUTE)).alias("to_minute"), *tables)
    )


def add_in_force(minutes: DataFrame, stretches: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each row of ``minutes(unit, minute, ...)`` with the structs of the stretch that holds it, NULL outside of all.

    Stretches are joined by day; those longer than a year by years, so that an open end costs no more rows.
    """
    names = [c for c in stretches.columns if c not in ("unit", "from_minute", "to_minute")]
    extent = interval_extent(stretches, start="from_minute", end="to_minute", bin_seconds=DAY, max_bins=MAX_DAYS)
    days = time_bin("to_minute", DAY) - time_bin("from_minute", DAY) + 1
    parts = [(stretches.where(days <= MAX_DAYS), DAY, extent.short_rows)]
    if extent.long_rows:
        parts.append((stretches.where(days > MAX_DAYS), MAX_DAYS * DAY, extent.long_rows))
    out = minutes
    for k, (part, width, n_rows) in enumerate(parts):
        bins = F.explode(F.sequence(time_bin("from_minute", width), time_bin("to_minute", width)))
        part = part.select(F.col("unit").alias("_unit"), "from_minute", "to_minute", F.struct(*names).alias(f"_held{k}"), bins.alias("_bin"))
        inside = (
            (F.col("unit") == F.col("_unit"))
            & (time_bin("minute", width) == F.col("_bin"))
            & F.col("minute").between(F.col("from_minute"), F.col("to_minute"))
        )
        out = out.join(F.broadcast(part) if n_rows <= broadcast_rows else part, inside, "left").drop("_unit", "from_minute", "to_minute", "_bin")
    held = F.coalesce(*[F.col(f"_held{k}") for k in range(len(parts))])
    return out.select(*minutes.columns, *[held[n].alias(n) for n in names])
