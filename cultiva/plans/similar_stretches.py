"""Where production batches came closest to the shape of a given stretch of a sensor's curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.labels import is_production
from cultiva.functions.timecols import whole_seconds
from cultiva.operators.intervals import interval_extent, near_intervals, range_join, valid_interval
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.readings_reports import minute_grid_interpolation

#: Readings further apart than this are not joined by a line.
MAX_GAP_SECONDS = 600


def _curve(readings: DataFrame, sensor: str) -> DataFrame:
    """Values of one sensor at whole minutes, without faults."""
    # A fault becomes NaN, not a missing row: an older value of the same time must not come back.
    value = F.when(F.col("value") == FAULT_VALUE, F.lit(float("nan"))).otherwise(F.col("value"))
    rows = readings.where(F.col("sensor") == sensor).withColumn("value", value)
    return minute_grid_interpolation(rows, MAX_GAP_SECONDS).where("value is not null").select("unit", "minute", "value")


def similar_stretch_search(
    readings: DataFrame,
    batches: DataFrame,
    unit: str = "FXPL01",
    sensor: str = "temp1",
    first_minute: dt.datetime = dt.datetime(2007, 6, 4, 0, 30),
    length: int = 60,
) -> DataFrame:
    """Per production batch, the run of ``length`` minutes most like the stretch that begins at ``first_minute`` on ``unit``.

    ``distance`` is the root mean square difference after taking each run's own mean from it, so only the shape counts.  Runs lie within one
    batch row, have no missing minute and share none with the stretch itself.  A stretch with missing minutes gives no rows.
    """
    margin = dt.timedelta(seconds=MAX_GAP_SECONDS)
    last_minute = first_minute + dt.timedelta(minutes=length - 1)

    def instant(t: dt.datetime):
        return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")

    around = readings.where((F.col("unit") == unit) & F.col("ts").between(instant(first_minute - margin), instant(last_minute + margin)))
    wanted = _curve(around, sensor).where(F.col("minute").between(instant(first_minute), instant(last_minute)))
    shape = [r["value"] for r in wanted.orderBy("minute").collect()]  # `length` values at most
    complete = len(shape) == length
    middle = sum(shape) / length
    centred = [v - middle for v in shape] if complete else [0.0] * length

    rows = batches.where(is_production("batch_id") & valid_interval("start_date", "end_date") & F.lit(complete))
    spans = rows.select("unit", "batch_id", "start_date", "end_date").distinct()
    bounds = {"start": "start_date", "end": "end_date"}
    extent = interval_extent(spans, **bounds)
    near = near_intervals(readings, spans, extent, ts="ts", **bounds, pad_seconds=MAX_GAP_SECONDS)
    minutes = range_join(_curve(near, sensor), spans, ts="minute", **bounds, extent=extent)

    number = F.floor(whole_seconds("minute") / 60)
    # The minutes of a run are columns of its first minute's row: sums over columns are far cheaper than over arrays.
    order = Window.partitionBy("unit", "batch_id", "start_date", "end_date").orderBy("number")
    run = ["value"] + [f"value_{i}" for i in range(1, length)]
    ahead = {c: F.lead("value", i).over(order) for i, c in enumerate(run) if i}
    runs = minutes.withColumn("number", number).withColumns(ahead | {"last": F.lead("number", length - 1).over(order)})
    runs = runs.where(F.col("last") == F.col("number") + length - 1)
    own = (F.col("unit") == unit) & (F.abs(F.col("number") - F.floor(whole_seconds(instant(first_minute)) / 60)) < length)
    total, squares = F.lit(0.0), F.lit(0.0)
    for c, v in zip(run, centred, strict=True):
        off = F.col(c) - F.col("mean") - F.lit(v)
        total, squares = total + F.col(c), squares + off * off
    distances = runs.where(~own).withColumn("mean", total / length).withColumn("distance", F.sqrt(squares / length))
    best = F.min(F.struct("distance", "minute"))
    return distances.groupBy("unit", "batch_id").agg(best["minute"].alias("first_minute"), best["distance"].alias("distance"))
