"""Connected components of a large graph by alternating star contractions.

Each turn points every node's larger neighbours at its smallest one, then
does the same among the smaller neighbours, until nothing changes.  The
number of turns grows with the logarithm of the longest chain.  Minima are
pre-aggregated before the shuffle and the joins are plain equi-joins, so a
node with a third of all edges is split by adaptive execution.  No links or labels
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node u to the smaller v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame, max_turns: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)`` except the smallest of each component.

    ``component`` is the smallest node that can be reached; nodes that are
    absent are their own component.  Self-loops, repeats and null ends are ignored.
    """
    now = written(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    before = None
    for _ in range(max_turns):
        now = written(_small_star(_large_star(now)).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {max_turns} turns")
