"""Consecutive ids in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.session import checkpoint_dir


def sequential_ids(df: DataFrame, order: Sequence[str | Column], start: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order`` (which must be total).

    The rows are range-partitioned and sorted, the partitioning is fixed by
    a reliable checkpoint, and each partition's offset comes from the
    per-partition row counts, one small row per partition.  Ids are then
    numbered inside each partition in parallel.
    """
    checkpoint_dir(df.sparkSession)
    order = list(order)
    fixed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], int(start)
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets or [(0, int(start))], "_pid int, _off long")
    w = Window.partitionBy("_pid").orderBy(*order)
    return (
        fixed.join(F.broadcast(offs), "_pid")
        .withColumn(id_col, F.col("_off") + F.row_number().over(w))
        .drop("_pid", "_off")
    )
