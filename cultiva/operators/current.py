"""Current readings: one row per (unit, sensor, ts), the one loaded last.

Stored readings carry exact repeats (retried writes) and whole files loaded
again later, some with corrected values.  Everything downstream works on the
current view, where the row with the greatest ``loaded_at`` wins.  Rows that
tie on ``loaded_at`` for a key are copies, so the choice is deterministic.

The dedup is one hash aggregation on the key with ``max_by``; its buffers
are fixed-width for numeric columns, so Spark combines map-side and only
shuffles the partial rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("unit", "sensor", "ts")
#: Rows of one task.  Removing repeats and ordering the rest takes about 500 bytes of memory a row.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int | None:
    """Number of tasks that bounds each one's share of ``rows``; None when the session's own number is left to decide.

    Counts ``rows``, which for a stored table reads no column.
    """
    n = -(-rows.count() // ROWS_PER_TASK)
    return n if n > rows.sparkSession.sparkContext.defaultParallelism else None


def current_readings(
    readings: DataFrame,
    columns: Sequence[str] = ("value",),
    cluster_by: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Latest-loaded row per (unit, sensor, ts), keeping ``columns``.

    ``columns`` may include ``source_file`` and ``loaded_at``.  With
    ``cluster_by`` (columns already on ``readings`` that are functions of the
    key, such as a time bin), the rows are first hash-partitioned on those
    columns and the dedup runs inside that partitioning, so a later join on
    the same columns needs no second shuffle of the readings.  ``tasks``
    (see ``tasks_for``) sets over how many tasks the rows are dealt.
    """
    cols = list(columns)
    group = list(KEY)
    if cluster_by or tasks:
        readings = readings.repartition(*filter(None, [tasks]), *(cluster_by or KEY))
    if cluster_by:
        group = list(cluster_by) + [k for k in KEY if k not in cluster_by]
    aggs = []
    for c in cols:
        if c == "loaded_at":
            aggs.append(F.max("loaded_at").alias("loaded_at"))
        else:
            aggs.append(F.max_by(c, "loaded_at").alias(c))
    if not aggs:
        aggs.append(F.max("loaded_at").alias("_loaded_at"))
    out = readings.groupBy(*group).agg(*aggs)
    if not cols:
        out = out.drop("_loaded_at")
    return out


def full_current_readings(readings: DataFrame) -> DataFrame:
    """Current readings with every stored column, in the stored column order."""
    return current_readings(readings, ("value", "source_file", "loaded_at")).select(
        "unit", "sensor", "ts", "value", "source_file", "loaded_at"
    )
