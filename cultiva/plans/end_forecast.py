"""Tell hours ahead when a running cultivation will end, from how far its curve has come.

The pH of a culture follows much the same curve whatever the length of the run; a slow run only passes through it more slowly.
The model therefore keeps mean curves over the share of the run that has passed, and a forecast asks which length makes the
readings so far fit them best.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cultiva.functions.timecols import seconds_between
from cultiva.operators.intervals import current_in_phases
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.numbering import sequential_ids
from cultiva.plans.phase_analytics import FAULT_VALUE
from cultiva.plans.phases import cultivation_spans

RUN = ["unit", "batch_id", "phase_start"]
FOLDS = 10
SLOT_SECONDS = 600
#: Parts into which the mean curves cut a run.
PARTS = 48
#: Runs are of one kind when they begin and end at about the same level: steps of this size between these bounds.
LEVEL_STEP, LOWEST, HIGHEST = 0.2, 4.0, 10.0
#: Least spread of levels around a mean curve and of the logarithm of lengths; step between the lengths that are tried.
LEAST_NOISE, LEAST_SPREAD, LENGTH_STEP = 0.01, 0.1, 0.01
#: Neighbouring slots err together: so many count as one observation.
SHARED_ERROR = 3.0
MAX_UNITS = 1_000_000


def run_curves(readings: DataFrame, batches: DataFrame, phases: DataFrame, sensor: str) -> DataFrame:
    """One row per production cultivation: its bounds, length in seconds, ``fold`` of units, and mean level of each slot with readings."""
    spans = cultivation_spans(batches, phases).where("phase_end > phase_start")
    folds = sequential_ids(spans.select("unit").distinct(), ["unit"], 0, "n").select("unit", (F.col("n") % FOLDS).alias("fold"))
    own = readings.where(F.col("sensor") == sensor).select("unit", "sensor", "ts", "value", "loaded_at")
    slot = F.floor(seconds_between("phase_start", "ts") / SLOT_SECONDS).cast("int").alias("slot")
    clean = current_in_phases(own, spans).where(~F.isnan("value") & (F.col("value") != FAULT_VALUE))
    levels = clean.groupBy(*RUN, slot).agg(F.avg("value").alias("level"))
    curves = levels.groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct("slot", "level"))).alias("curve"))
    return (
        spans.join(curves, RUN, "left")
        .join(broadcast_if_small(folds, MAX_UNITS), "unit")
        .withColumns({"seconds": seconds_between("phase_start", "phase_end"), "curve": F.coalesce("curve", F.array())})
    )


def _level_bin(level: Column) -> Column:
    return F.round(F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), level)) / LEVEL_STEP).cast("int")


def learned_curves(runs: DataFrame) -> dict[int, list[tuple]]:
    """For each fold, the kinds of runs that the units of all other folds had.

    A kind is: logarithm of its number of runs, mean curve (parts and levels) with its variance, lengths to try and the logarithm of how likely each is.
    Only sums per fold, kind and part reach the driver, whatever the number of runs.
    """
    part = F.least(F.lit(PARTS - 1), F.floor((F.col("slot") + 0.5) * SLOT_SECONDS / F.col("seconds") * PARTS)).cast("int")
    placed = runs.select(*RUN, "fold", "seconds", F.inline("curve")).withColumn("part", part)
    begin, end = (_level_bin(F.avg(F.when(c, F.col("level")))) for c in (F.col("part") < PARTS // 4, F.col("part") >= PARTS - PARTS // 4))
    kinds = placed.groupBy(*RUN).agg(F.concat_ws("-", F.coalesce(begin, F.lit(0)), F.coalesce(end, F.lit(0))).alias("kind"))
    log = F.log("seconds")
    lengths = runs.join(kinds, RUN, "left").groupBy("fold", "kind").agg(F.count("*").alias("n"), F.sum(log).alias("total"), F.sum(log * log).alias("squares"))
    levels = placed.join(kinds, RUN).groupBy("fold", "kind", "part").agg(
        F.count("*").alias("n"), F.sum("level").alias("total"), F.sum(F.col("level") * F.col("level")).alias("squares")
    )

    def sums_of_others(rows: list[Row], *keys: str) -> dict[int, dict[tuple, np.ndarray]]:
        others: dict[int, dict[tuple, np.ndarray]] = {fold: defaultdict(lambda: np.zeros(3)) for fold in range(FOLDS)}
        for row in rows:
            for fold in range(FOLDS):
                if fold != row["fold"]:
                    others[fold][tuple(row[k] for k in keys)] += (row["n"], row["total"], row["squares"])
        return others

    of_lengths, of_levels = sums_of_others(lengths.collect(), "kind"), sums_of_others(levels.collect(), "kind", "part")
    model: dict[int, list[tuple]] = {fold: [] for fold in range(FOLDS)}
    for fold, others in of_lengths.items():
        for (kind,), (n, total, squares) in others.items():
            middle = total / n
            spread = max(LEAST_SPREAD, np.sqrt(max(0.0, squares / n - middle**2)))
            logs = np.arange(middle - 3 * spread, middle + 3 * spread, LENGTH_STEP)
            curve = sorted((p, *s) for (k, p), s in of_levels[fold].items() if k == kind)
            parts, counts, totals, sq = np.array(curve).T if curve else np.zeros((4, 0))
            means = totals / counts
            noise = max(LEAST_NOISE**2, float((sq - counts * means**2).sum() / counts.sum())) if curve else 1.0
            chance = -(((logs - middle) / spread) ** 2) / 2 - np.log(spread)
            model[fold].append((np.log(n), (parts + 0.5) / PARTS, means, noise, np.exp(logs), chance))
    return model


def expected_lengths(kinds: list[tuple], slots: np.ndarray, levels: np.ndarray, hours: int) -> list[float] | None:
    """Expected length of a run in seconds, as told after each full hour from the slots complete by then; None without any model."""
    if not kinds:
        return None
    elapsed = np.arange(1, hours + 1) * 3600.0
    complete = np.searchsorted((slots + 1) * SLOT_SECONDS, elapsed, side="right")
    scores = []
    for count, parts, means, noise, lengths, chance in kinds:
        misfit = np.zeros((len(slots) + 1, len(lengths)))
        if len(parts):
            expected = np.interp(((slots + 0.5) * SLOT_SECONDS)[:, None] / lengths, parts, means)
            misfit[1:] = np.cumsum((levels[:, None] - expected) ** 2, axis=0) / (2 * noise * SHARED_ERROR)
            misfit[1:] += (np.arange(1, len(slots) + 1) * np.log(noise) / (2 * SHARED_ERROR))[:, None]
        elif len(slots):
            misfit[1:] = np.inf  # a kind without readings explains none
        scores.append(count + chance - misfit[complete])
    lengths = np.concatenate([k[4] for k in kinds])
    order = np.argsort(lengths)
    lengths, scores = lengths[order], np.concatenate(scores, axis=1)[:, order]
    out = []
    for now, score in zip(elapsed, scores, strict=True):
        possible = (lengths > now) & np.isfinite(score)
        if not possible.any():
            out.append(now * (1 + LENGTH_STEP))  # it has outlasted all that is known
            continue
        weight = np.cumsum(np.exp(score[possible] - score[possible].max()))
        out.append(float(lengths[possible][np.searchsorted(weight, weight[-1] / 2)]))
    return out


def cultivation_end_forecast(readings: DataFrame, batches: DataFrame, phases: DataFrame, sensor: str = "ph1") -> DataFrame:
    """``predicted_end`` of every production cultivation, told anew after each hour of it.

    A forecast rests on the readings up to ``forecast_at`` and on the runs of other units, never on the unit's own intervals or later readings.
    It is NULL only when no other unit has a cultivation.
    """
    runs = run_curves(readings, batches, phases, sensor).checkpoint(eager=True)
    model = learned_curves(runs)

    @F.pandas_udf("array<double>")
    def forecasts(slots: pd.Series, levels: pd.Series, hours: pd.Series, fold: pd.Series) -> pd.Series:
        rows = zip(slots, levels, hours, fold, strict=True)
        return pd.Series([expected_lengths(model[f], np.asarray(s, float), np.asarray(v, float), h) for s, v, h, f in rows], dtype=object)

    hours = (F.ceil(F.col("seconds") / 3600) - 1).cast("int")
    told = runs.where(hours > 0).select(*RUN, hours.alias("hours"), forecasts("curve.slot", "curve.level", hours, "fold").alias("told"))
    hourly = told.select(*RUN, "told", F.explode(F.sequence(F.lit(1), F.col("hours"))).alias("hour"))
    return hourly.select(
        *RUN,
        (F.col("phase_start") + F.make_dt_interval(hours=F.col("hour"))).alias("forecast_at"),
        (F.col("phase_start") + F.make_dt_interval(secs=F.ceil(F.get("told", F.col("hour") - 1)).cast("decimal(18,6)"))).alias("predicted_end"),
    )
