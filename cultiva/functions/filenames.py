"""Parts of landed file names: ``<unit>_<stamp>_<kind>.<ext>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(name: str | Column) -> Column:
    """The name without the text from its last '.' on (the whole name when it has no '.')."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def file_unit(name: str | Column) -> Column:
    """Equipment tag: the text before the first '_'."""
    return F.substring_index(_col(name), "_", 1)


def file_kind(name: str | Column) -> Column:
    """The stem after its second '_' (``PH1``, ``batch_info``); NULL with fewer than two '_'."""
    stem = file_stem(name)
    return F.when(stem.rlike("^[^_]*_[^_]*_"), F.regexp_extract(stem, "^[^_]*_[^_]*_(.*)$", 1))


def file_suffix(name: str | Column) -> Column:
    """The stem after its last '_'."""
    return F.substring_index(file_stem(name), "_", -1)
