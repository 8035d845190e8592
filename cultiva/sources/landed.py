"""Scan landed text files held as raw lines in ``landed_lines``.

Each landed file arrives as rows (file_name, line_no, line, received_at).
Line 1 is a tab-separated header; columns are bound by header name, so
reordered columns and extra columns work.  A trailing carriage return is
removed from every line and blank lines are skipped.

The header of every file is found once (one row per file) and joined to the
data lines.  The header table is broadcast after a count shows it is small,
so the data lines are never shuffled by file name, and one very large file
does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.filenames import file_kind, file_stem, file_suffix, file_unit
from cultiva.operators.joins import broadcast_if_small

SENSOR_COLUMNS = ("timestamp", "value")
BATCH_INFO_COLUMNS = ("StartDate", "EndDate", "BatchID")
BATCH_PHASE_COLUMNS = ("StartDate", "EndDate", "BatchPhase")
INTERVAL_KINDS = ("batch_info", "batch_phase")
HEADER_BROADCAST_ROWS = 1_000_000


def clean_line(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def with_file_parts(landed: DataFrame) -> DataFrame:
    return landed.withColumns(
        {"unit": file_unit("file_name"), "kind": file_kind("file_name"), "fields": F.split(clean_line(), "\t", -1)}
    )


def headers(landed: DataFrame) -> DataFrame:
    """One row per file: file_name, unit, kind and its header fields (from line 1)."""
    return with_file_parts(landed.where(F.col("line_no") == 1)).select(
        "file_name", "unit", "kind", F.col("fields").alias("header")
    )


def has_columns(header: str | Column, names: Sequence[str]) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    out = None
    for n in names:
        c = F.array_contains(h, n)
        out = c if out is None else out & c
    return out


def data_lines(landed: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once the carriage return is removed."""
    return (
        landed.where(F.col("line_no") > 1)
        .withColumn("_clean", clean_line())
        .where(F.col("_clean") != "")
        .select("file_name", "line_no", "received_at", F.split("_clean", "\t", -1).alias("fields"), "line")
    )


def bind_columns(
    landed: DataFrame,
    kinds: DataFrame | Sequence[str],
    columns: Sequence[str],
    out_names: Sequence[str] | None = None,
) -> DataFrame:
    """Data lines of files of the given kinds whose header holds ``columns``, with those fields as text.

    ``kinds`` is a list of kinds or a one-column DataFrame of kinds.  Fields
    are picked by their position in the file's header; a field missing from
    a short line is NULL.  Output: file_name, unit, kind, line_no,
    received_at, line and one column per name in ``out_names``.
    """
    out_names = list(out_names or columns)
    h = headers(landed)
    if isinstance(kinds, DataFrame):
        kcol = kinds.columns[0]
        h = h.join(broadcast_if_small(kinds.select(F.col(kcol).alias("kind")).distinct(), 10_000), "kind", "left_semi")
    else:
        h = h.where(F.col("kind").isin(*kinds))
    h = h.where(has_columns("header", columns)).select(
        "file_name",
        "unit",
        "kind",
        *[F.array_position("header", c).cast("int").alias(f"_p{i}") for i, c in enumerate(columns)],
    )
    d = data_lines(landed).join(broadcast_if_small(h, HEADER_BROADCAST_ROWS), "file_name", "inner")
    return d.select(
        "file_name",
        "unit",
        "kind",
        "line_no",
        "received_at",
        "line",
        *[F.get("fields", F.col(f"_p{i}") - 1).alias(n) for i, n in enumerate(out_names)],
    )


def route_files(landed: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """One row per landed non-interval file: unit, name suffix, the sensor it feeds (or NULL) and whether it routes."""
    names = landed.select("file_name").distinct()
    kind = file_kind("file_name")
    names = names.where(kind.isNull() | ~kind.isin(*INTERVAL_KINDS))
    m = broadcast_if_small(sensor_map.select(F.col("file_suffix").alias("suffix"), "sensor"), 10_000)
    r = names.select("file_name", file_unit("file_name").alias("unit"), file_suffix("file_name").alias("suffix"))
    return r.join(m, "suffix", "left").select(
        "file_name", "unit", "suffix", "sensor", F.col("sensor").isNotNull().alias("routed")
    )


def scan_sensor_files(landed: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Data lines of sensor files (kind is a known file suffix) as timestamp and value text."""
    return bind_columns(landed, sensor_map.select("file_suffix"), SENSOR_COLUMNS)


def scan_batch_info_files(landed: DataFrame) -> DataFrame:
    """Data lines of batch interval files as start, end and batch id text."""
    return bind_columns(landed, ["batch_info"], BATCH_INFO_COLUMNS, ["start_date", "end_date", "batch_id"])


def scan_batch_phase_files(landed: DataFrame) -> DataFrame:
    """Data lines of phase interval files as start, end and phase label text."""
    return bind_columns(landed, ["batch_phase"], BATCH_PHASE_COLUMNS, ["start_date", "end_date", "batch_phase"])


__all__ = [
    "bind_columns",
    "read_landed_files",
    "file_stem",
    "headers",
    "route_files",
    "scan_batch_info_files",
    "scan_batch_phase_files",
    "scan_sensor_files",
]


def read_landed_files(spark, path: str, path_glob: str | None = None, received_at=None) -> DataFrame:
    """Landed text files on disk as landed-line rows: file_name, line_no, line, received_at.

    ``path`` is a folder (or glob) of arriving files; ``path_glob`` narrows
    the file names (for example ``'*.tsv'``).  Each file becomes its numbered
    lines (1 is the header); ``received_at`` defaults to the file's
    modification time, zone-free.  Lines end at a line feed; an empty file
    has none.

    Large files are read in blocks by many tasks.  A line's number is its
    place in the block plus the lines of the file's earlier blocks, which
    come from one count per block.
    """
    from cultiva.functions.timecols import from_instant

    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select(
        "_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    lines = raw.join(broadcast_if_small(shifts, HEADER_BROADCAST_ROWS), ["_path", "_block"]).select(
        "file_name", "_mtime", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), "line"
    )
    when = from_instant("_mtime") if received_at is None else F.lit(received_at).cast("timestamp_ntz")
    return lines.select("file_name", "line_no", "line", when.alias("received_at"))
