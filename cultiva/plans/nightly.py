"""The nightly run: load landed files, write the summary report, write the difference series.

Stages run in order and each records its completion in the table store
(commit ``night-<run id>-<stage>``), so a rerun after a stop skips finished stages and
repeats only the rest.  The ingest stage commits its rows and its
completion record together.  A load with violations writes nothing and
stops the run with ``LoadRejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cultiva.plans.differences import all_batch_differences
from cultiva.plans.ingest import ingest_landed_files
from cultiva.plans.summary import batch_stats
from cultiva.sources import fs
from cultiva.sources.reports import (
    batch_stats_csv_report,
    difference_series,
    read_difference_series,
    write_difference_series,
)
from cultiva.sources.store import TableStore

STAGE_SCHEMA = "stage string, rows_written bigint"
STAGES = ("ingest", "summary", "differences")


class LoadRejected(RuntimeError):
    """The landed files broke load rules; nothing was written."""

    def __init__(self, violations: DataFrame, n: int):
        super().__init__(f"load rejected: {n} violation(s); nothing was written")
        self.violations = violations
        self.n = n


def _commit(run_id: str, stage: str) -> str:
    return f"night-{run_id}-{stage}"


def _record(spark: SparkSession, store: TableStore, run_id: str, stage: str, n: int) -> None:
    store.commit({"stage": spark.createDataFrame([(stage, int(n))], STAGE_SCHEMA)}, commit_id=_commit(run_id, stage))


def nightly_run(
    spark: SparkSession,
    landed: DataFrame,
    sensor_map: DataFrame,
    store: TableStore,
    report_path: str,
    series_path: str,
    run_id: str,
) -> DataFrame:
    """Run the remaining stages of the night ``run_id``; returns (stage, rows_written) of its completed stages.

    Another night loads its own files under its own id.  The report is
    replaced; the difference series go to ``<series_path>/<run_id>``.
    """
    series_path = f"{series_path}/{run_id}"

    def done(stage: str) -> bool:
        return store.has_commit(_commit(run_id, stage))

    if not done("ingest"):
        rows_commit = _commit(run_id, "rows")
        if store.has_commit(rows_commit):
            n = sum(store.read_commit(rows_commit, t).count() for t in ("readings", "batch_info", "batch_phase"))
        else:
            violations, n = ingest_landed_files(spark, landed, sensor_map, store, commit_id=rows_commit)
            bad = violations.count()
            if bad:
                raise LoadRejected(violations, bad)
        _record(spark, store, run_id, "ingest", n)
    readings, batches, phases = store.read("readings"), store.read("batch_info"), store.read("batch_phase")
    if not done("summary"):
        report = batch_stats_csv_report(spark, batch_stats(readings, batches, phases), report_path)
        _record(spark, store, run_id, "summary", report.count())
    if not done("differences"):
        if not fs.exists(spark, series_path):
            write_difference_series(spark, difference_series(all_batch_differences(readings, batches, phases)), series_path)
        _record(spark, store, run_id, "differences", read_difference_series(spark, series_path).count())
    stages = [store.read_commit(_commit(run_id, stage), "stage", STAGE_SCHEMA) for stage in STAGES]
    return stages[0].unionAll(stages[1]).unionAll(stages[2])
