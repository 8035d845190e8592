"""The clock shift that keeps the readings of two redundant probes in one minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.functions.timecols import epoch_seconds
from cultiva.operators.alignment import SENSOR_MAP_MAX_ROWS, asof_pairs, with_channels
from cultiva.operators.current import current_readings, tasks_for
from cultiva.operators.intervals import interval_extent, near_intervals, range_join, valid_interval
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.runs import coalesce_runs
from cultiva.plans.phases import production_cultivation


def alignment_shift_search(
    readings: DataFrame,
    batches: DataFrame,
    phases: DataFrame,
    sensor_map: DataFrame,
    max_lag_seconds: int = 60,
    used_shift: int = 30,
) -> DataFrame:
    """Per production batch and sensor type, the shift in seconds that parts the fewest pairs of readings.

    A pair is a channel-2 reading in a cultivation phase and the latest channel-1 reading at most ``max_lag_seconds`` before it.
    A shift parts it when the two shifted times lie in different minutes.  ``n_split_30`` counts the pairs parted by ``used_shift``,
    the shift behind the published differences.  Of equally good shifts the smallest counts.

    The shifts that part a pair follow each other, with 0 after 59, and there are as many as the pair is long in seconds.  So a pair only notes
    where they begin and end, and the number of pairs that a shift parts is the sum of the notes up to it.
    """
    matches = production_cultivation(batches, phases).where(valid_interval("phase_start", "phase_end"))
    spans = coalesce_runs(matches, ["unit", "batch_id"], "phase_start", "phase_end")  # each reading lies in one at most
    bounds = {"ts": "ts", "start": "run_start", "end": "run_end"}
    extent = interval_extent(spans, start="run_start", end="run_end")
    near = near_intervals(readings, spans, extent, **bounds, pad_seconds=max_lag_seconds)
    catalogue = sensor_map.select("sensor", "sensor_type", "channel").distinct()
    tasks = tasks_for(readings)

    def channel(number: int) -> DataFrame:
        """Times of one channel's readings; other sensors are left out before the readings are shuffled, and so are the values."""
        own = catalogue.where(F.col("channel") == number)
        rows = near.join(broadcast_if_small(own.select("sensor").distinct(), SENSOR_MAP_MAX_ROWS), "sensor", "left_semi")
        return with_channels(current_readings(rows, (), tasks=tasks), own).select("unit", "sensor_type", "ts", F.lit(0.0).alias("value"))

    second = range_join(channel(2), spans, **bounds, extent=extent).select("unit", "sensor_type", "ts", "value", "batch_id")
    pairs = asof_pairs(second, channel(1), max_lag_seconds=max_lag_seconds)

    first, last = (F.floor(epoch_seconds(ts)).cast("long") for ts in ("ts_1", "ts_2"))
    length = F.least(last - first, F.lit(60))
    begin, end = (F.pmod(-first - n, F.lit(60)).cast("int") for n in (length, F.lit(0)))
    around = F.when((length > 0) & (begin + length >= 60), 1).otherwise(0)  # parted by 59, so open before 0

    def note(shift: Column, change: Column, pairs: int) -> Column:
        return F.struct(shift.alias("shift"), change.cast("long").alias("change"), F.lit(pairs).cast("long").alias("pairs"))

    batch = ["unit", "batch_id", "sensor_type"]
    notes = F.array(note(F.lit(0), around, 1), note(begin, F.lit(1), 0), note(end, F.lit(-1), 0))
    changes = pairs.select(*batch, F.inline(notes)).groupBy(*batch, "shift").agg(F.sum("change").alias("change"), F.sum("pairs").alias("pairs"))
    tried = changes.withColumn("shift", F.explode(F.sequence("shift", F.lit(59)))).groupBy(*batch, "shift")
    counts = tried.agg(F.sum("pairs").alias("n_pairs"), F.sum("change").alias("n_split"))
    best = F.min(F.struct("n_split", "shift"))
    return counts.groupBy(*batch).agg(
        F.max("n_pairs").alias("n_pairs"),
        F.max(F.when(F.col("shift") == used_shift, F.col("n_split"))).alias("n_split_30"),
        best["shift"].alias("best_shift"),
        best["n_split"].alias("n_split_best"),
    )
