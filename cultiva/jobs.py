"""Entry points that read the stored tables from a folder and run one query.

Every function takes a ``SparkSession`` and the folder holding the tables
as ``<table>.parquet`` and returns a lazy DataFrame; nothing is collected.
Parameters keep the defaults of the process: the ``cultivation`` phase,
the ``TEST`` prefix for test batches and the four sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cultiva.plans import archive as _archive
from cultiva.plans import audit as _audit
from cultiva.plans import clock_shift as _shift
from cultiva.plans import control_charts as _charts
from cultiva.plans import differences as _diff
from cultiva.plans import end_forecast as _end_forecast
from cultiva.plans import excursions as _excursions
from cultiva.plans import history as _history
from cultiva.plans import interval_reports as _ir
from cultiva.plans import phase_analytics as _pa
from cultiva.plans import phases as _phases
from cultiva.plans import readings_reports as _rr
from cultiva.plans import summary as _summary
from cultiva.plans import ingest as _ingest
from cultiva.plans import merge as _merge
from cultiva.plans import models as _models
from cultiva.plans import publication as _publication
from cultiva.plans import recognition as _recognition
from cultiva.plans import reconcile as _reconcile
from cultiva.plans import repair as _repair
from cultiva.plans import similar_stretches as _similar
from cultiva.session import scratch_path
from cultiva.sources import database as _db
from cultiva.sources import landed as _landed
from cultiva.sources import reports as _reports
from cultiva.sources.store import TableStore
from cultiva.sources.tables import read_batches, read_landed, read_phases, read_readings, read_sensor_map


def _rbp(spark: SparkSession, folder: str):
    return read_readings(spark, folder), read_batches(spark, folder), read_phases(spark, folder)


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.batch_stats(*_rbp(spark, folder))


def readings_in_phase(spark: SparkSession, folder: str) -> DataFrame:
    return _phases.readings_in_phase(*_rbp(spark, folder))


def avg_per_batch(spark: SparkSession, folder: str, sensor: str = "temp1") -> DataFrame:
    return _summary.avg_per_batch(*_rbp(spark, folder), sensor=sensor)


def join_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.join_sensor_stats(*_rbp(spark, folder))


def batch_stats_multi_agg(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.batch_stats_multi_agg(*_rbp(spark, folder))


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.sensor_coverage(*_rbp(spark, folder))


def batches_missing_from_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.batches_missing_from_stats(*_rbp(spark, folder))


def batch_stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.batch_stats_rollup(*_rbp(spark, folder))


def batch_rank_within_unit(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.batch_rank_within_unit(*_rbp(spark, folder))


def sensor_difference(
    spark: SparkSession, folder: str, batch_id: str = "KAPL010000", sensor_type: str = "temp"
) -> DataFrame:
    return _diff.sensor_difference(*_rbp(spark, folder), batch_id=batch_id, sensor_type=sensor_type)


def merged_sensor_difference(spark: SparkSession, folder: str, batch_id: str = "KAPL010000") -> DataFrame:
    return _diff.merged_sensor_difference(*_rbp(spark, folder), batch_id=batch_id)


def all_batch_differences(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.all_batch_differences(*_rbp(spark, folder))


def truncated_minute_differences(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.truncated_minute_differences(*_rbp(spark, folder))


def nearest_minute_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.nearest_minute_pairs(read_readings(spark, folder), read_sensor_map(spark, folder))


def asof_sensor_difference(spark: SparkSession, folder: str, max_lag_seconds: int = 120) -> DataFrame:
    return _diff.asof_sensor_difference(
        *_rbp(spark, folder), read_sensor_map(spark, folder), max_lag_seconds=max_lag_seconds
    )


def top_disagreement_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.top_disagreement_minutes(*_rbp(spark, folder))


def sensor_disagreement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.sensor_disagreement_summary(*_rbp(spark, folder))


def difference_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.difference_histogram(*_rbp(spark, folder))


def sensor_calibration_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.sensor_calibration_offsets(*_rbp(spark, folder))


def calibration_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.calibration_regression(*_rbp(spark, folder))


def sensor_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.sensor_pair_correlation(*_rbp(spark, folder))


def difference_drift_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.difference_drift_trend(*_rbp(spark, folder))


def approx_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _diff.approx_difference_quantiles(*_rbp(spark, folder))


def daily_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.daily_sensor_stats(read_readings(spark, folder))


def minute_downsample(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.minute_downsample(read_readings(spark, folder))


def reading_gaps(spark: SparkSession, folder: str, min_gap_seconds: float = 300) -> DataFrame:
    return _rr.reading_gaps(read_readings(spark, folder), min_gap_seconds)


def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.latest_reading_per_sensor(read_readings(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.late_file_report(read_readings(spark, folder))


def fault_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.fault_value_report(read_readings(spark, folder))


def check_unique_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.check_unique_readings(read_readings(spark, folder))


def approx_distinct_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.approx_distinct_minutes(read_readings(spark, folder))


def stratified_reading_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return _rr.stratified_reading_sample(read_readings(spark, folder), fraction, seed)


def rolling_mean_10min(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.rolling_mean_10min(read_readings(spark, folder))


def minute_grid_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    return _rr.minute_grid_interpolation(read_readings(spark, folder))


def batch_phase_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.batch_phase_match_rows(read_batches(spark, folder), read_phases(spark, folder))


def production_batch_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.production_batch_ids(read_batches(spark, folder))


def batch_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.batch_phase_summary(read_batches(spark, folder), read_phases(spark, folder))


def coalesce_unit_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.coalesce_unit_runs(read_batches(spark, folder))


def orphan_phases(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.orphan_phases(read_batches(spark, folder), read_phases(spark, folder))


def phases_outlasting_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.phases_outlasting_batch(read_batches(spark, folder), read_phases(spark, folder))


def overlapping_batches(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.overlapping_batches(read_batches(spark, folder))


def unit_utilization_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.unit_utilization_monthly(read_batches(spark, folder))


def batch_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.batch_kind_counts(read_batches(spark, folder))


def time_weighted_batch_means(spark: SparkSession, folder: str) -> DataFrame:
    return _pa.time_weighted_batch_means(*_rbp(spark, folder))


def outlier_readings(spark: SparkSession, folder: str, k: float = 4.0) -> DataFrame:
    return _pa.outlier_readings(*_rbp(spark, folder), k=k)


def golden_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _pa.golden_batch_profile(*_rbp(spark, folder))


def approx_batch_medians(spark: SparkSession, folder: str) -> DataFrame:
    return _pa.approx_batch_medians(*_rbp(spark, folder))


def _store(spark: SparkSession, folder: str, store_root: str | None, label: str) -> TableStore:
    """A store over the stored tables of ``folder`` whose new commits go to ``store_root``.

    Without ``store_root`` the commits go to a fresh folder under the
    session's checkpoint folder, leaving ``folder`` untouched.
    """
    return TableStore(spark, store_root or scratch_path(spark, label), base=folder)


def scan_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.scan_sensor_files(read_landed(spark, folder), read_sensor_map(spark, folder)).select(
        "file_name", "line_no", "timestamp", "value"
    )


def scan_batch_info_files(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.scan_batch_info_files(read_landed(spark, folder)).select(
        "file_name", "unit", "line_no", "start_date", "end_date", "batch_id"
    )


def scan_batch_phase_files(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.scan_batch_phase_files(read_landed(spark, folder)).select(
        "file_name", "unit", "line_no", "start_date", "end_date", "batch_phase"
    )


def route_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.route_files(read_landed(spark, folder), read_sensor_map(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.coerce_types(read_landed(spark, folder), read_sensor_map(spark, folder)).select(
        "file_name", "line_no", "unit", "sensor", "ts", "value", "violation"
    )


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.normalize_missing(read_batches(spark, folder), read_landed(spark, folder))


def check_cross_load_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.check_cross_load_duplicates(
        read_landed(spark, folder), read_readings(spark, folder), read_sensor_map(spark, folder)
    )


def check_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.check_column_constraints(
        read_batches(spark, folder), read_phases(spark, folder), read_readings(spark, folder)
    )


def assign_interval_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.assign_interval_ids(read_landed(spark, folder), read_batches(spark, folder), read_phases(spark, folder))


def ingest_landed_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, folder, store_root, "ingest")
    violations, _ = _ingest.ingest_landed_files(spark, read_landed(spark, folder), read_sensor_map(spark, folder), store)
    return violations


def load_interval_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, folder, store_root, "intervals")
    return _ingest.load_interval_files(spark, read_landed(spark, folder), store)


def quarantine_ingest(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, folder, store_root, "quarantine")
    return _ingest.quarantine_ingest(spark, read_landed(spark, folder), read_sensor_map(spark, folder), store)


def incremental_ingest_restart(
    spark: SparkSession, folder: str, store_root: str | None = None, files_per_group: int | None = None
) -> DataFrame:
    store = _store(spark, folder, store_root, "incremental")
    return _ingest.incremental_ingest(
        spark, read_landed(spark, folder), read_sensor_map(spark, folder), store, files_per_group=files_per_group
    )


def merge_reading_corrections(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "current-readings")
    return _merge.merge_into_current(spark, read_readings(spark, folder), target)


def batch_stats_csv_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or f"{scratch_path(spark, 'report')}.csv"
    return _reports.batch_stats_csv_report(spark, _summary.batch_stats(*_rbp(spark, folder)), path)


def difference_series_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "difference-series")
    merged = _diff.all_batch_differences(*_rbp(spark, folder))
    _reports.write_difference_series(spark, _reports.difference_series(merged), path)
    return _reports.read_difference_series(spark, path)


def derby_url(spark: SparkSession) -> str:
    """URL of a new embedded Apache Derby database under the checkpoint folder (single-process use)."""
    path = scratch_path(spark, "derby")
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return f"jdbc:derby:{path};create=true"


def database_export(
    spark: SparkSession, folder: str, url: str | None = None, user: str | None = None, password: str | None = None
) -> DataFrame:
    r, b, p = _rbp(spark, folder)
    return _db.database_export(
        spark, {"readings": r, "batch_info": b, "batch_phase": p}, url or derby_url(spark), user=user, password=password
    )


def batch_stats_from_database(
    spark: SparkSession, url: str, user: str | None = None, password: str | None = None
) -> DataFrame:
    t = _db.read_tables(spark, url, user=user, password=password)
    return _summary.batch_stats(t["readings"], t["batch_info"], t["batch_phase"])


def batch_profile_clustering(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return _models.batch_profile_clustering(*_rbp(spark, folder), k=k)


def difference_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return _models.difference_anomaly_model(*_rbp(spark, folder))


def changepoint_detection(spark: SparkSession, folder: str) -> DataFrame:
    return _models.changepoint_detection(*_rbp(spark, folder))


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _models.temperature_forecast(*_rbp(spark, folder))


def unit_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return _ir.unit_state_timeline(read_batches(spark, folder), read_phases(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _summary.correction_impact(*_rbp(spark, folder))


def process_history_table(spark: SparkSession, folder: str) -> DataFrame:
    return _history.process_history_table(*_rbp(spark, folder), read_sensor_map(spark, folder))


def summary_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history.summary_revision_history(*_rbp(spark, folder))


def landed_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _reconcile.landed_store_reconciliation(
        read_landed(spark, folder), read_readings(spark, folder), read_sensor_map(spark, folder)
    )


def repair_interval_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _repair.repair_interval_bounds(read_batches(spark, folder), read_phases(spark, folder))


def golden_profile_excursions(spark: SparkSession, folder: str) -> DataFrame:
    return _excursions.golden_profile_excursions(*_rbp(spark, folder))


def phase_recognition_model(spark: SparkSession, folder: str) -> DataFrame:
    return _recognition.phase_recognition_model(*_rbp(spark, folder), read_sensor_map(spark, folder))


def archive_compressed_series(spark: SparkSession, folder: str) -> DataFrame:
    return _archive.archive_compressed_series(read_readings(spark, folder), read_sensor_map(spark, folder))


def control_chart_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _charts.control_chart_signals(*_rbp(spark, folder))


def alignment_shift_search(spark: SparkSession, folder: str) -> DataFrame:
    return _shift.alignment_shift_search(*_rbp(spark, folder), read_sensor_map(spark, folder))


def batch_audit_record(spark: SparkSession, folder: str) -> DataFrame:
    return _audit.batch_audit_record(*_rbp(spark, folder))


def similar_stretch_search(spark: SparkSession, folder: str) -> DataFrame:
    return _similar.similar_stretch_search(read_readings(spark, folder), read_batches(spark, folder))


def cultivation_end_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _end_forecast.cultivation_end_forecast(*_rbp(spark, folder))


def refresh_published_results(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Publish the stored tables' results in a new store, then load the landed files and renew what they affect."""
    store = _store(spark, folder, store_root, "publication")
    if not store.commit_ids():
        _publication.publish_results(store)
    return _publication.refresh_published_results(read_landed(spark, folder), read_sensor_map(spark, folder), store)
