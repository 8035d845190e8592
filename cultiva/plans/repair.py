"""Restore missing and reversed bounds of batch and phase rows from the unit's own timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.operators.timeseries import DAY, with_next

_COLUMNS = ["table_name", "id", "unit", "start_date", "end_date", "label"]


def _labelled(rows: DataFrame, name: str, label: str) -> DataFrame:
    return rows.select(F.lit(name).alias("table_name"), "id", "unit", "start_date", "end_date", F.col(label).alias("label"))


def _instants(rows: DataFrame, table_name: str) -> DataFrame:
    """The stored bounds of ``rows`` as instants known to the rows of ``table_name``."""
    bounds = F.explode(F.array("start_date", "end_date"))
    return rows.select(F.lit(table_name).alias("table_name"), "unit", bounds.alias("instant")).where("instant is not null")


def repair_interval_bounds(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """All batch and phase rows, repeated ones once, with usable bounds where the unit's timeline gives them.

    ``repair`` says what was done: reversed bounds are ``swapped``; a missing bound is ``filled`` with the nearest instant at
    which something is known to start or end on the unit, for batches among batch rows, for phases among both; rows stay
    ``open`` when there is none.  A bound that is present is itself a known instant, so the missing one is its neighbour in
    time: one ordered pass over the distinct instants finds it, without comparing rows with each other.
    """
    b = _labelled(batches, "batch_info", "batch_id")
    p = _labelled(phases, "batch_phase", "batch_phase")
    rows = b.unionAll(p).groupBy(*[c for c in _COLUMNS if c != "id"]).agg(F.min("id").alias("id")).select(*_COLUMNS)

    known = _instants(b, "batch_info").unionAll(_instants(b, "batch_phase")).unionAll(_instants(p, "batch_phase")).distinct()
    neighbours = with_next(known, ["table_name", "unit"], "instant", carry=(), bucket_seconds=366 * DAY).where("next_ts is not null")
    after = neighbours.select("table_name", "unit", F.col("instant").alias("start_date"), F.col("next_ts").alias("next_instant"))
    before = neighbours.select("table_name", "unit", F.col("next_ts").alias("end_date"), F.col("instant").alias("last_instant"))

    s, e = F.col("start_date"), F.col("end_date")
    filled = rows.join(after, ["table_name", "unit", "start_date"], "left").join(before, ["table_name", "unit", "end_date"], "left")
    start = F.when(s > e, e).when(s.isNull(), F.col("last_instant")).otherwise(s)
    end = F.when(s > e, s).when(e.isNull(), F.col("next_instant")).otherwise(e)
    repair = F.when(s > e, F.lit("swapped")).when(s.isNull() | e.isNull(), F.when(start.isNull() | end.isNull(), F.lit("open")).otherwise(F.lit("filled")))
    return filled.select("table_name", "id", "unit", start.alias("start_date"), end.alias("end_date"), "label", repair.alias("repair"))
