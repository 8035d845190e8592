"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows.

    Larger inputs are returned unchanged and joined by shuffling both sides.
    The count runs as its own small job over ``df``.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
