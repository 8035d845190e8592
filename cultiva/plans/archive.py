"""Thin sensor series for long-term storage within a fixed error.

Between two kept readings the series is redrawn as a straight line.  From a kept reading, the next one to keep is the
farthest that a line reaches with everything between within the error, so none can be left out afterwards.  Each task does this for a month of a
sensor.  A month's first and last readings are kept at first; where the series runs on without an outage, they are then left out again
if the line between their neighbours is good enough.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.timecols import seconds_between, time_bin
from cultiva.operators.alignment import SENSOR_MAP_MAX_ROWS
from cultiva.operators.current import current_readings, tasks_for
from cultiva.operators.intervals import interval_extent, near_intervals, range_join
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.timeseries import DAY, with_next
from cultiva.session import checkpoint_dir

MAX_ERROR = {"temp": 0.2, "ph": 0.05}
OUTAGE_SECONDS = 300
SPAN_SECONDS = 30 * DAY
SERIES = ["unit", "sensor"]

_KEPT = "unit string, sensor string, ts timestamp_ntz, value double, max_error double, starts boolean, ends boolean"


def thin(seconds: np.ndarray, values: np.ndarray, max_error: float) -> list[int]:
    """Places of the readings to keep of a series without outages, its first and last among them.

    Every reading between the kept one and a candidate narrows the slopes a line may have.  Once none is left, no reading farther on can be reached.
    """
    kept, at, n = [0], 0, len(seconds)
    while at < n - 1:
        low, high, start, size, best = -np.inf, np.inf, at + 1, 32, at + 1
        while start < n and low <= high:
            part = slice(start, min(n, start + size))
            time, rise = seconds[part] - seconds[at], values[part] - values[at]
            lows = np.maximum.accumulate(np.concatenate(([low], (rise - max_error) / time)))
            highs = np.minimum.accumulate(np.concatenate(([high], (rise + max_error) / time)))
            slope = rise / time
            reached = np.flatnonzero((slope >= lows[:-1]) & (slope <= highs[:-1]))
            if len(reached):
                best = start + int(reached[-1])
            low, high, start, size = lows[-1], highs[-1], part.stop, 2 * size
        kept.append(best)
        at = best
    return kept


def _thin_span(rows: pd.DataFrame) -> pd.DataFrame:
    """Kept readings of one span of a series, and whether each starts or ends a stretch without outages.

    For the span's own first and last reading that is not known yet (null).
    """
    rows = rows.sort_values("ts", ignore_index=True)
    seconds = (rows["ts"] - rows["ts"].iloc[0]).dt.total_seconds().to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(seconds) > OUTAGE_SECONDS) + 1).tolist(), len(rows)]
    kept, starts, ends = [], [], []
    for first, stop in zip(cuts[:-1], cuts[1:], strict=True):
        found = thin(seconds[first:stop], rows["value"].to_numpy()[first:stop], rows["max_error"].iloc[0])
        kept += [first + k for k in found]
        starts += [k == 0 for k in found]
        ends += [first + k == stop - 1 for k in found]
    out = rows.loc[kept, ["unit", "sensor", "ts", "value", "max_error"]]
    out["starts"], out["ends"] = pd.array(starts, "boolean"), pd.array(ends, "boolean")
    out.iloc[0, 5] = out.iloc[-1, 6] = pd.NA
    return out


def _join_spans(kept: DataFrame) -> DataFrame:
    """Settle ``starts`` and ``ends`` at the spans' edges; ``doubtful`` marks edges inside a stretch, which may be superfluous."""
    edge = F.col("starts").isNull() | F.col("ends").isNull()
    order = Window.partitionBy(*SERIES).orderBy("ts")  # two rows for each month of a sensor

    def outage(start, end):
        return F.coalesce(seconds_between(start, end) > OUTAGE_SECONDS, F.lit(True))

    edges = (
        kept.where(edge)
        .withColumns({"before": F.lag("ts").over(order), "after": F.lead("ts").over(order)})
        .withColumns({"starts": F.coalesce("starts", outage("before", "ts")), "ends": F.coalesce("ends", outage("ts", "after"))})
        .withColumn("doubtful", ~F.col("starts") & ~F.col("ends"))
    )
    return kept.where(~edge).withColumn("doubtful", F.lit(False)).unionByName(edges.drop("before", "after"))


def _superfluous(kept: DataFrame, readings: DataFrame) -> DataFrame:
    """Doubtful readings that the line between their kept neighbours makes superfluous: ``unit, sensor, before, ts, after``."""
    names = {"next_ts": "mid", "next_value": "mid_value", "next_doubtful": "mid_doubtful"}
    pairs = with_next(kept, SERIES, carry=["value", "doubtful"], bucket_seconds=SPAN_SECONDS).withColumnsRenamed(names)
    threes = with_next(pairs, SERIES, carry=["mid", "mid_value"], bucket_seconds=SPAN_SECONDS).where("mid_doubtful")
    lines = threes.select(
        *SERIES, F.col("ts").alias("before"), F.col("value").alias("from_value"), "mid", F.col("next_mid").alias("after"),
        F.col("next_mid_value").alias("to_value"), "max_error",
    )
    extent = interval_extent(lines, start="before", end="after")
    near = current_readings(near_intervals(readings, lines, extent, ts="ts", start="before", end="after")).where(~F.isnan("value"))
    between = range_join(near, lines, ts="ts", start="before", end="after", by=SERIES, extent=extent)
    share = seconds_between("before", "ts") / seconds_between("before", "after")
    error = F.abs(F.col("value") - F.col("from_value") - share * (F.col("to_value") - F.col("from_value")))
    worst = between.groupBy(*SERIES, "before", "mid", "after", "max_error").agg(F.max(error).alias("error"))
    return worst.where(F.col("error") <= F.col("max_error")).select(*SERIES, "before", F.col("mid").alias("ts"), "after")


def _left_out(superfluous: DataFrame, turn: int) -> DataFrame:
    """Those of the superfluous readings that can go together: of neighbours, the one with the higher hash in this turn."""
    ranked = superfluous.withColumn("place", F.xxhash64("ts", F.lit(turn)))
    other = ranked.select(*SERIES, F.col("ts").alias("other"), F.col("place").alias("other_place"))
    rival = other.select(*SERIES, F.col("other").alias("before"), F.col("other_place").alias("place_before"))
    ranked = ranked.join(rival, [*SERIES, "before"], "left")
    rival = other.select(*SERIES, F.col("other").alias("after"), F.col("other_place").alias("place_after"))
    ranked = ranked.join(rival, [*SERIES, "after"], "left")
    strongest = F.greatest("place", "place_before", "place_after") == F.col("place")  # greatest skips nulls
    return ranked.where(strongest).select(*SERIES, "before", "ts", "after")


def archive_compressed_series(
    readings: DataFrame, sensor_map: DataFrame, max_error: Mapping[str, float] = MAX_ERROR, span_seconds: int = SPAN_SECONDS
) -> DataFrame:
    """The current readings to keep so that lines between them redraw every series within ``max_error`` of its sensor type.

    Series are split at outages of more than five minutes, whose first and last readings stay.  NaN readings are left out, fault values
    are values like others.  No kept reading is superfluous: without it, some reading would lie too far from the new line.
    Sensors of unknown type keep all that does not lie exactly on a line.
    """
    spark = readings.sparkSession
    checkpoint_dir(spark)
    stored = readings.select(*SERIES, "ts", "value", "loaded_at")
    errors = F.coalesce(*[F.when(F.col("sensor_type") == t, F.lit(float(e))) for t, e in max_error.items()], F.lit(0.0))
    types = broadcast_if_small(sensor_map.select("sensor", errors.alias("max_error")).distinct(), SENSOR_MAP_MAX_ROWS)
    spans = stored.withColumn("span", time_bin("ts", span_seconds))
    current = current_readings(spans, cluster_by=[*SERIES, "span"], tasks=tasks_for(readings)).where(~F.isnan("value"))
    typed = current.join(types, "sensor", "left").fillna(0.0, ["max_error"])
    kept = _join_spans(typed.groupBy(*SERIES, "span").applyInPandas(_thin_span, _KEPT).checkpoint(eager=True))

    turn = 0
    while not kept.where("doubtful").isEmpty():
        superfluous = _superfluous(kept, stored).checkpoint(eager=True)
        gone = _left_out(superfluous, turn).checkpoint(eager=True)
        still = superfluous.select(*SERIES, "ts").unionAll(gone.select(*SERIES, F.explode(F.array("before", "after")).alias("ts"))).distinct()
        inner = ~F.col("starts") & ~F.col("ends")
        kept = (
            kept.drop("doubtful")
            .join(gone.select(*SERIES, "ts"), [*SERIES, "ts"], "left_anti")
            .join(still.withColumn("near", F.lit(True)), [*SERIES, "ts"], "left")
            .withColumn("doubtful", F.col("near").isNotNull() & inner)
            .drop("near")
            .checkpoint(eager=True)
        )
        turn += 1
    return kept.select(*SERIES, "ts", "value")
