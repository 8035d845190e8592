"""Published results that are kept up to date: a load renews only the batches that it affects.

The batch summary and the difference series are published in the table store.  Each publication appends the rows of the batches it
renews and names these batches; of a batch, the rows of its latest publication count.  Files of other batches are never rewritten.
New rows, the names of the loaded files and the renewed results go into one commit, so a run that stops anywhere has either loaded and published
a file or done neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.operators.intervals import range_join
from cultiva.operators.joins import broadcast_if_small
from cultiva.plans.differences import all_batch_differences
from cultiva.plans.ingest import LOADED_FILES_SCHEMA, interval_tables, landed_days, load_interval_rows, quarantine_split
from cultiva.plans.phases import SENSORS, production_cultivation
from cultiva.plans.summary import batch_stats
from cultiva.sources.store import TableStore

BATCH = ["unit", "batch_id"]
MEANS = [f"avg_{s}" for s in SENSORS]
RENEWED = "published_batches"
RENEWED_SCHEMA = "unit string, batch_id string, publication long"
#: Published tables with their plans and columns.
RESULTS = {
    "published_stats": (
        batch_stats,
        f"unit string, batch_id string, batch_duration interval day to second, {', '.join(f'{m} double' for m in MEANS)}",
    ),
    "published_differences": (
        all_batch_differences,
        "unit string, batch_id string, date timestamp_ntz, temp_difference double, ph_difference double",
    ),
}
#: Partners of a reading at the edge of a phase can lie so far outside it.
EDGE_SECONDS = 60
MAX_RENEWED = 1_000_000
#: Means closer than this share of their size are equal: sums depend on the order of their parts.
ROUNDING = 1e-9


def read_published(store: TableStore, name: str) -> DataFrame:
    """The rows of a published table that count now."""
    latest = store.read_committed(RENEWED, RENEWED_SCHEMA).groupBy(*BATCH).agg(F.max("publication").alias("publication"))
    rows = store.read_committed(name, f"{RESULTS[name][1]}, publication long")
    return rows.join(broadcast_if_small(latest, MAX_RENEWED), [*BATCH, "publication"]).drop("publication")


def _publication(store: TableStore, readings: DataFrame, batches: DataFrame, phases: DataFrame, renewed: DataFrame) -> dict[str, DataFrame]:
    """The results of the given tables as the next publication."""
    last = store.read_committed(RENEWED, RENEWED_SCHEMA).agg(F.max("publication")).first()[0]
    number = F.lit(0 if last is None else last + 1).cast("long").alias("publication")
    out = {name: plan(readings, batches, phases).select("*", number).checkpoint(eager=True) for name, (plan, _) in RESULTS.items()}
    return out | {RENEWED: renewed.select(*BATCH, number)}


def publish_results(store: TableStore) -> None:
    """Publish both results for all batches of the store."""
    tables = [store.read(t) for t in ("readings", "batch_info", "batch_phase")]
    store.commit(_publication(store, *tables, tables[1].select(*BATCH).distinct()))


def _edge() -> Column:
    return F.make_dt_interval(secs=F.lit(EDGE_SECONDS))


def affected_batches(readings: DataFrame, new_batches: DataFrame, new_phases: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Cultivations (``unit, batch_id, phase_start, phase_end``) whose results new rows can change.

    These are the ones that match a new batch or phase row, or have one of the new ``readings`` in them or within a minute of them.
    ``batches`` and ``phases`` hold all rows, new ones included.
    """
    spans = production_cultivation(batches, phases).select("batch_row_id", "phase_row_id", *BATCH, "phase_start", "phase_end")
    parts = [
        spans.join(new.select(F.col("id").alias(key)), key, "left_semi").select(*BATCH, "phase_start", "phase_end")
        for key, new in (("batch_row_id", new_batches), ("phase_row_id", new_phases))
    ]
    wide = spans.withColumns({"from": F.col("phase_start") - _edge(), "to": F.col("phase_end") + _edge()})
    touched = range_join(readings.select("unit", "ts").distinct(), wide, ts="ts", start="from", end="to")
    return parts[0].unionByName(parts[1]).unionByName(touched.select(*BATCH, "phase_start", "phase_end")).distinct()


def _equal_means(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= ROUNDING * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | (~F.isnan(a) & ~F.isnan(b) & close)


def changed_batches(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Batches whose published rows differ, with their numbers of rows before and after."""
    stats, series = RESULTS
    key = [*BATCH, "batch_duration"]
    old, new = (rows[stats].select(*key, F.struct(*MEANS).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    equal = F.col("old").isNotNull() & F.col("new").isNotNull()
    for m in MEANS:
        equal &= _equal_means(F.col(f"old.{m}"), F.col(f"new.{m}"))
    changed = old.join(new, key, "full").where(~F.coalesce(equal, F.lit(False))).select(*BATCH)

    points = before[series].withColumn("n", F.lit(-1)).unionByName(after[series].withColumn("n", F.lit(1)))
    moved = points.groupBy(*before[series].columns).agg(F.sum("n").alias("n")).where("n <> 0").select(*BATCH)

    counts = None
    for name, table in (("stats_before", before[stats]), ("stats_after", after[stats]), ("differences_before", before[series]), ("differences_after", after[series])):
        part = table.select(*BATCH, F.lit(name).alias("which"))
        counts = part if counts is None else counts.unionByName(part)
    names = ("stats_before", "stats_after", "differences_before", "differences_after")
    totals = counts.groupBy(*BATCH).agg(*[F.count(F.when(F.col("which") == n, 1)).alias(n) for n in names])
    return totals.join(changed.unionByName(moved).distinct(), BATCH, "left_semi")


def refresh_published_results(landed: DataFrame, sensor_map: DataFrame, store: TableStore) -> DataFrame:
    """Load landed files that the store doesn't know yet and renew the published results of the batches they affect.

    Bad sensor lines go to the quarantine; interval rows get new ids.  Returns ``unit, batch_id`` of the batches whose published rows changed, with
    their numbers of summary and difference rows before and after.  Without new files nothing is written and nothing returned.
    """
    known = store.read_committed("loaded_files", LOADED_FILES_SCHEMA).select("file_name")
    fresh = landed.join(known, "file_name", "left_anti")
    files = fresh.groupBy("file_name").agg(F.min("received_at").alias("received_at")).checkpoint(eager=True)
    before = {name: read_published(store, name) for name in RESULTS}
    if files.isEmpty():
        return changed_batches(before, before).limit(0)

    accepted, quarantine = quarantine_split(fresh, store.read("readings", days=landed_days(fresh, sensor_map)), sensor_map)
    accepted = accepted.checkpoint(eager=True)
    batches, phases = store.read("batch_info"), store.read("batch_phase")
    new_batches, new_phases = interval_tables(load_interval_rows(fresh, batches, phases).checkpoint(eager=True))
    batches, phases = batches.unionByName(new_batches), phases.unionByName(new_phases)

    affected = affected_batches(accepted, new_batches, new_phases, batches, phases).checkpoint(eager=True)
    renewed = affected.select(*BATCH).distinct()
    own = broadcast_if_small(renewed, MAX_RENEWED)
    batches = batches.join(own, BATCH, "left_semi")
    # All cultivations of a renewed batch are computed again, so the readings of all of them are needed.
    spans = production_cultivation(batches, phases).where("phase_start <= phase_end")
    day = F.explode(F.sequence(F.to_date(F.col("phase_start") - _edge()), F.to_date(F.col("phase_end") + _edge())))
    days = [r[0] for r in spans.select(day).distinct().collect()]  # bounded by the calendar
    readings = store.read("readings", days=days).unionByName(accepted)

    tables = _publication(store, readings, batches, phases, renewed)
    after = {name: tables[name].drop("publication") for name in RESULTS}
    changes = changed_batches({n: rows.join(own, BATCH, "left_semi") for n, rows in before.items()}, after).checkpoint(eager=True)
    loaded = {"readings": accepted, "batch_info": new_batches, "batch_phase": new_phases, "quarantine": quarantine, "loaded_files": files}
    store.commit(loaded | tables)
    return changes
