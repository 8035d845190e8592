"""Strict parsing of landed text cells into timestamps and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cultiva.functions.labels import MISSING_TOKENS

# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# A decimal number with optional sign and '.' as the separator.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """A ``TIMESTAMP_NTZ`` for a valid calendar time in the fixed layout, else NULL.

    The pattern check rejects other layouts that a plain cast would accept
    (a bare year, a 'T' separator); the cast then rejects impossible dates
    such as February 30th.
    """
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_value(text: str | Column) -> Column:
    """NaN for NULL or a missing token, the number for a plain decimal, else NULL."""
    t = _col(text)
    return (
        F.when(t.isNull() | t.isin(*MISSING_TOKENS), F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    )
