"""Tell from the sensors alone what a unit was doing, with a model learned from the recorded intervals of other units.

The model is a naive Bayes classifier on binned features: the temperature, the pH and how far the temperature lies above its
own recent mean.  Its counts add up, so one pass over the minutes serves every fold of units: the model for a fold
is the total without the fold's own counts.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultiva.functions.labels import is_missing
from cultiva.operators.intervals import CULTIVATION, PREPARATION
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.timeline import add_in_force, in_force
from cultiva.operators.timeseries import trailing_stats
from cultiva.plans.history import minute_values

IDLE = "idle"
LABELS = (IDLE, PREPARATION, CULTIVATION)
FOLDS = 10
TREND_SECONDS = 1800
#: Lowest value, width and number of bins of each feature; values beyond the ends fall into the last bins.
BINS = {"temp": (0.0, 0.5, 120), "ph": (4.0, 0.05, 120), "trend": (-10.0, 0.25, 80)}
MAX_UNITS = 1_000_000


def recorded_labels(batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Stretches of minutes with one recorded label: ``unit, from_minute, to_minute, label``.  Contradicting records give none."""
    tables = {
        IDLE: batches.where(is_missing("batch_id")),
        **{label: phases.where(F.col("batch_phase") == label) for label in (PREPARATION, CULTIVATION)},
    }
    stretches = in_force(**{name: t.select("id", "unit", "start_date", "end_date") for name, t in tables.items()})
    found = F.filter(F.array(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in LABELS]), lambda x: x.isNotNull())
    return stretches.where(F.size(found) == 1).select("unit", "from_minute", "to_minute", found[0].alias("label"))


def _bin(feature: str) -> Column:
    low, width, n = BINS[feature]
    return F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor((F.col(feature) - low) / width))).cast("int")


def minute_features(readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """``unit, minute``, the unit's ``fold`` and the bin of each feature, NULL where its sensors are silent."""
    minutes = minute_values(readings, sensor_map).select("unit", "minute", "temp", "ph")
    recent = trailing_stats(minutes, ["unit"], "minute", "temp", TREND_SECONDS)
    units = readings.select("unit").distinct().withColumn("fold", F.row_number().over(Window.orderBy("unit")) % FOLDS)
    return (
        recent.withColumn("trend", F.col("temp") - F.col("rolling_mean"))
        .join(broadcast_if_small(units, MAX_UNITS), "unit")
        .select("unit", "minute", "fold", *[_bin(f).alias(f) for f in BINS])
    )


def _model(counts: Counter) -> list[tuple]:
    """``fold, feature, bin`` and the log-likelihood under each label, from the counts of all other folds."""
    totals: Counter = Counter()
    per_label: Counter = Counter()
    for (fold, feature, place, label), n in counts.items():
        totals[feature, place, label] += n
        per_label[feature, label] += n
        per_label[fold, feature, label] += n
    rows = []
    for fold in range(FOLDS):
        for feature, (_, _, n_bins) in BINS.items():
            for place in range(n_bins):
                chance = []
                for label in LABELS:
                    seen = totals[feature, place, label] - counts[fold, feature, place, label]
                    of_all = per_label[feature, label] - per_label[fold, feature, label]
                    chance.append(log((seen + 1) / (of_all + n_bins)))
                rows.append((fold, feature, place, *chance))
    return rows


def phase_recognition_model(readings: DataFrame, batches: DataFrame, phases: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """``predicted_phase`` for every unit and minute with readings: 'preperation', 'cultivation' or 'idle'.

    A unit's predictions rest on its readings and on a model that was learned from other units.  All labels are taken as equally likely beforehand,
    so short phases are recognised too.  Without any other unit, or where no sensor of a known type speaks, the answer is 'idle'.
    """
    features = minute_features(readings, sensor_map).checkpoint(eager=True)
    known = add_in_force(features, recorded_labels(batches, phases)).where("label is not null")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in BINS]))
    seen = known.select("fold", "label", values.alias("at")).where("at.bin is not null")
    counted = seen.groupBy("fold", "at.feature", "at.bin", "label").count().collect()  # at most FOLDS x bins x labels rows
    rows = _model(Counter({tuple(r)[:4]: r["count"] for r in counted}))

    names = [f"_{k}" for k in range(len(LABELS))]
    model = readings.sparkSession.createDataFrame(rows, f"fold int, feature string, bin int, {', '.join(f'{n} double' for n in names)}")
    scored = features
    for f in BINS:
        part = model.where(F.col("feature") == f).select("fold", F.col("bin").alias(f), F.struct(*names).alias(f"{f}_chance"))
        scored = scored.join(F.broadcast(part), ["fold", f], "left")
    sums = [sum((F.coalesce(F.col(f"{f}_chance.{n}"), F.lit(0.0)) for f in BINS), F.lit(0.0)) for n in names]
    best = F.greatest(*sums)
    label = F.coalesce(*[F.when(s == best, F.lit(name)) for s, name in zip(sums, LABELS, strict=True)])
    return scored.select("unit", "minute", label.alias("predicted_phase"))
