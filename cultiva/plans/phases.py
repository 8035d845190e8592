"""The shared core of the summaries: current readings inside production cultivation phases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.functions.labels import is_production
from cultiva.operators.intervals import (
    CULTIVATION,
    DEFAULT_BIN_SECONDS,
    DEFAULT_BROADCAST_ROWS,
    batch_phase_matches,
    current_in_phases,
)

SENSORS = ("temp1", "temp2", "ph1", "ph2")


def check_sensors(names: Sequence[str]) -> list[str]:
    """The names, after checking each is a known sensor; an unknown name raises."""
    names = list(names)
    unknown = [n for n in names if n not in SENSORS]
    if unknown:
        raise KeyError(f"unknown sensor(s) {unknown}; known sensors are {list(SENSORS)}")
    return names


def production_cultivation(
    batches: DataFrame,
    phases: DataFrame,
    phase: str = CULTIVATION,
    batch_id: str | None = None,
) -> DataFrame:
    """Batch-phase matches with phases labelled exactly ``phase``.

    Batch rows are the production rows, or, when ``batch_id`` is given, the
    rows carrying exactly that id (test ids included).  Both tables are
    filtered before the range join, so only the relevant intervals are
    expanded into bins.
    """
    if batch_id is None:
        b = batches.where(is_production("batch_id"))
    else:
        b = batches.where(F.col("batch_id") == F.lit(batch_id))
    p = phases.where(F.col("batch_phase") == phase)
    return batch_phase_matches(b, p)


def cultivation_spans(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Production cultivations once each: ``unit, batch_id, phase_start`` and the latest ``phase_end`` recorded for them."""
    return production_cultivation(batches, phases).groupBy("unit", "batch_id", "phase_start").agg(F.max("phase_end").alias("phase_end"))


def phase_readings(
    readings: DataFrame,
    batches: DataFrame,
    phases: DataFrame,
    *,
    sensors: Sequence[str] | None = SENSORS,
    phase: str = CULTIVATION,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Current readings tagged with every production ``phase`` match that contains them.

    Columns: batch_row_id, phase_row_id, unit, batch_id, phase_start,
    phase_end, sensor, ts, value.  A reading on a boundary shared by two
    phases appears under both; repeated batch or phase rows repeat it.
    """
    r = readings
    if sensors is not None:
        r = r.where(F.col("sensor").isin(*check_sensors(sensors)))
    matches = production_cultivation(batches, phases, phase).select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "phase_start", "phase_end"
    )
    j = current_in_phases(
        r.select("unit", "sensor", "ts", "value", "loaded_at"),
        matches,
        bin_seconds=bin_seconds,
        broadcast_rows=broadcast_rows,
    )
    return j.select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "phase_start", "phase_end", "sensor", "ts", "value"
    )


def readings_in_phase(readings: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Each current reading with every production cultivation phase of its unit containing it."""
    return phase_readings(readings, batches, phases, sensors=None).select(
        "batch_row_id", "phase_row_id", "unit", "batch_id", "sensor", "ts", "value"
    )
