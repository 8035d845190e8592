"""Time alignment of redundant sensors.

Each sensor type (temperature, pH) has two probes, channel 1 and channel 2,
that are not sampled at the same instant.  ``minute_pairs`` pairs readings
of the two channels whose minute labels are equal: every channel-2 reading
with every channel-1 reading of the same unit, type and minute, so m and n
readings in a minute give m x n pairs.  Nothing is averaged first; the
fan-out is part of the result.

``asof_pairs`` pairs each channel-2 reading instead with the latest
channel-1 reading at or before it, within a maximum lag.  The first is an
equi-join on the minute label.  The second is a last-value window over time
bins of width >= the lag, with each channel-1 reading placed in the (at most
two) bins it can serve, so no reading meets every partner of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import minute_of, time_bin
from cultiva.operators.joins import broadcast_if_small

# Sensor catalogue used when no sensor_map table is given: sensor, its type and channel.
DEFAULT_SENSOR_MAP = (
    ("Temp1", "temp1", "temp", 1),
    ("Temp2", "temp2", "temp", 2),
    ("PH1", "ph1", "ph", 1),
    ("PH2", "ph2", "ph", 2),
)
SENSOR_TYPES = ("temp", "ph")
SENSOR_MAP_MAX_ROWS = 10_000


def default_sensor_map(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(DEFAULT_SENSOR_MAP), "file_suffix string, sensor string, sensor_type string, channel int"
    )


def check_types(types) -> list[str]:
    types = list(types)
    bad = [t for t in types if t not in SENSOR_TYPES]
    if bad:
        raise KeyError(f"unknown sensor type(s) {bad}; known types are {list(SENSOR_TYPES)}")
    return types


def with_channels(readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Readings with ``sensor_type`` and ``channel`` from the sensor catalogue."""
    m = broadcast_if_small(sensor_map.select("sensor", "sensor_type", "channel"), SENSOR_MAP_MAX_ROWS)
    return readings.join(m, "sensor", "inner")


def minute_pairs(
    channel2: DataFrame,
    channel1: DataFrame,
    *,
    mode: str = "nearest",
) -> DataFrame:
    """Pair channel-2 rows with channel-1 rows of equal unit, sensor_type and minute.

    ``channel2`` needs unit, sensor_type, ts, value (other columns are kept);
    ``channel1`` needs unit, sensor_type, ts, value.  Either may already
    carry its minute label as ``date``.  Output has ``date`` (the shared
    minute), ``ts_1``, ``ts_2``, ``value_1``, ``value_2`` and
    ``difference = value_2 - value_1``.

    The join keys are (unit, date) with the type as a residual condition:
    inputs hash-partitioned on (unit, date), as ``current_readings`` leaves
    them when clustered that way, are joined without another shuffle, and a
    minute holds only a few readings of each type.
    """
    c2 = channel2.withColumnRenamed("ts", "ts_2").withColumnRenamed("value", "value_2")
    if "date" not in c2.columns:
        c2 = c2.withColumn("date", minute_of("ts_2", mode))
    c1 = channel1.withColumnRenamed("ts", "ts_1").withColumnRenamed("value", "value_1")
    if "date" not in c1.columns:
        c1 = c1.withColumn("date", minute_of("ts_1", mode))
    c1 = c1.select("unit", "date", F.col("sensor_type").alias("_type_1"), "ts_1", "value_1")
    # Equal types, written as a two-sided range so that Catalyst keeps it as a
    # residual condition; as an equality it would join the keys and force a
    # reshuffle on (type, unit, date).
    same_type = (F.col("_type_1") <= F.col("sensor_type")) & (F.col("_type_1") >= F.col("sensor_type"))
    j = c2.join(c1, ["unit", "date"], "inner").where(same_type).drop("_type_1")
    return j.withColumn("difference", F.col("value_2") - F.col("value_1"))


def asof_pairs(channel2: DataFrame, channel1: DataFrame, *, max_lag_seconds: int = 120) -> DataFrame:
    """Each channel-2 row with the latest channel-1 row at or before it, at most ``max_lag_seconds`` earlier.

    ``channel2`` needs unit, sensor_type, ts and value; all of its columns
    are kept, and so are repeated rows.  Rows without a channel-1 reading in
    the window are dropped.
    """
    width = max(10 * int(max_lag_seconds), 3600)  # few readings serve two bins
    lag = F.make_dt_interval(secs=F.lit(int(max_lag_seconds)))
    bins = F.array_distinct(F.array(time_bin("ts", width), time_bin(F.col("ts") + lag, width)))
    c1 = channel1.select(
        "unit",
        "sensor_type",
        F.col("ts").alias("_at"),
        F.struct(F.col("ts").alias("ts_1"), F.col("value").alias("value_1")).alias("_earlier"),
        F.lit(False).alias("_wanted"),
        F.explode(bins).alias("_bin"),
    )
    c2 = channel2.withColumnsRenamed({"ts": "ts_2", "value": "value_2"}).withColumns(
        {"_at": F.col("ts_2"), "_wanted": F.lit(True), "_bin": time_bin("ts_2", width)}
    )
    # At equal times channel 1 comes first, so that it serves channel 2.
    w = (
        Window.partitionBy("unit", "sensor_type", "_bin")
        .orderBy("_at", "_wanted", "_earlier")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = c2.unionByName(c1, allowMissingColumns=True).withColumn("_last", F.last("_earlier", ignorenulls=True).over(w))
    return (
        rows.where(F.col("_wanted") & (F.col("_last.ts_1") >= F.col("ts_2") - lag))
        .select(*[c for c in c2.columns if c not in ("_at", "_wanted", "_bin")], "_last.ts_1", "_last.value_1")
        .withColumn("difference", F.col("value_2") - F.col("value_1"))
    )
