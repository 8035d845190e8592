"""Compare landed sensor files with the store before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.operators.current import current_readings
from cultiva.operators.intervals import interval_extent, near_intervals, range_join
from cultiva.plans.ingest import coerce_types


def landed_store_reconciliation(landed: DataFrame, readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Per landed sensor file, how its lines relate to the stored readings and what the store has that the file lacks.

    Lines are invalid, new, the same as stored or changed.  ``n_missing`` counts current readings of the unit and sensor between
    the file's first and last time that none of its lines has.  Nothing is loaded.

    Stored readings are narrowed to the files' units and hours before they are shuffled.  Both sides then meet in one full outer join on the
    file and time, which shows readings that only one of them has.
    """
    lines = coerce_types(landed, sensor_map).select("file_name", "unit", "sensor", "ts", "value", "violation")
    files = lines.groupBy("file_name", "unit", "sensor").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    spans = files.select(F.col("file_name").alias("for_file"), "unit", "sensor", "first_ts", "last_ts")
    extent = interval_extent(spans, start="first_ts", end="last_ts")
    near = near_intervals(
        readings.select("unit", "sensor", "ts", "value", "loaded_at"), spans, extent, ts="ts", start="first_ts", end="last_ts"
    )
    stored = range_join(current_readings(near), spans, ts="ts", start="first_ts", end="last_ts", by=["unit", "sensor"], extent=extent)
    stored = stored.select("for_file", F.col("ts").alias("stored_ts"), F.col("value").alias("stored_value"))

    both = lines.join(stored, (F.col("file_name") == F.col("for_file")) & (F.col("ts") == F.col("stored_ts")), "full")
    is_line, invalid, known = F.col("file_name").isNotNull(), F.col("violation").isNotNull(), F.col("stored_ts").isNotNull()
    same = F.col("value").eqNullSafe(F.col("stored_value"))
    changed = is_line & ~invalid & known & ~same
    numbers = ~F.isnan("value") & ~F.isnan("stored_value")
    counts = both.groupBy(F.coalesce("file_name", "for_file").alias("file_name")).agg(
        F.count(F.when(is_line, 1)).alias("n_lines"),
        F.count(F.when(is_line & invalid, 1)).alias("n_invalid"),
        F.count(F.when(is_line & ~invalid & ~known, 1)).alias("n_new"),
        F.count(F.when(is_line & ~invalid & known & same, 1)).alias("n_same"),
        F.count(F.when(changed, 1)).alias("n_changed"),
        F.max(F.when(changed & numbers, F.abs(F.col("value") - F.col("stored_value")))).alias("max_change"),
        F.count(F.when(~is_line, 1)).alias("n_missing"),
    )
    return files.join(counts, "file_name").select(
        "file_name", "unit", "sensor", "n_lines", "n_invalid", "n_new", "n_same", "n_changed", "max_change", "first_ts", "last_ts", "n_missing"
    )
