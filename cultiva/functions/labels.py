"""Rules for batch ids: missing-value tokens, production, test and idle rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a pandas-style loader reads as a missing value (its default
# NA tokens), compared exactly: no trimming and no case folding.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Batch ids that start with this prefix (case-sensitive) mark test runs.
TEST_PREFIX = "TEST"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is NULL or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def normalize_missing(c: str | Column) -> Column:
    """The text itself, or NULL when it is missing (see ``is_missing``)."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def is_production(c: str | Column, test_prefix: str = TEST_PREFIX) -> Column:
    """True for a real production batch id: not missing and not a test id.

    Never NULL, so it can be used directly in ``where``.
    """
    c = _col(c)
    return ~is_missing(c) & ~c.startswith(test_prefix)


def batch_kind(c: str | Column, test_prefix: str = TEST_PREFIX) -> Column:
    """'idle', 'test' or 'production' for a batch id."""
    c = _col(c)
    return (
        F.when(is_missing(c), F.lit("idle"))
        .when(c.startswith(test_prefix), F.lit("test"))
        .otherwise(F.lit("production"))
    )
