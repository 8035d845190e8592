"""Loading landed files: whole-load validation, quarantine, restartable groups, nightly stages."""

import datetime as dt

import pytest

from cultiva.plans import ingest
from cultiva.plans.nightly import LoadRejected, nightly_run
from cultiva.sources.store import TableStore
from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA, LANDED_LINES_SCHEMA, READINGS_SCHEMA, SENSOR_MAP_SCHEMA
from tests.compare import rows_of_spark
from tests.landed_data import R1, SENSOR_MAP, landed_rows, stored_readings


@pytest.fixture()
def inputs(spark):
    landed = spark.createDataFrame(landed_rows(), LANDED_LINES_SCHEMA)
    smap = spark.createDataFrame(SENSOR_MAP, SENSOR_MAP_SCHEMA)
    readings = spark.createDataFrame(stored_readings(), READINGS_SCHEMA)
    return landed, smap, readings


def test_violations_cover_every_rule(spark, inputs):
    landed, smap, readings = inputs
    got = sorted(tuple(r) for r in ingest.landed_violations(landed, readings, smap).collect())
    assert got == sorted(
        [
            ("U1_20240501_Temp3.tsv", 1, "unknown_kind"),
            ("U1_20240501_PH1.tsv", 1, "missing_column"),
            ("U1_20240501_PH2.tsv", 2, "bad_value"),
            ("U1_20240501_PH2.tsv", 3, "bad_timestamp"),
            ("U1_20240501_PH2.tsv", 4, "bad_value"),
            ("U1_20240501_PH2.tsv", 5, "duplicate_key"),
            ("U1_20240501_Temp1.tsv", 2, "duplicate_key"),
            ("U1_20240502_Temp1.tsv", 2, "duplicate_key"),
            ("U1_20240501_batch_info.csv", 4, "bad_timestamp"),
            ("U1_20240501_batch_info.csv", 4, "id_too_long"),
        ]
    )


def test_coerce_binds_by_header_name_and_maps_missing_to_nan(spark, inputs):
    landed, smap, _ = inputs
    rows = {(r["file_name"], r["line_no"]): r for r in ingest.coerce_types(landed, smap).collect()}
    a = rows[("U1_20240501_Temp1.tsv", 2)]
    assert (a["ts"], a["value"], a["violation"]) == (dt.datetime(2024, 5, 1, 7), 30.5, None)
    assert ("U1_20240501_Temp1.tsv", 4) not in rows
    nan = rows[("U1_20240501_Temp1.tsv", 5)]["value"]
    assert nan != nan


def test_rejected_load_writes_nothing(spark, inputs, scratch):
    landed, smap, readings = inputs
    store = TableStore(spark, scratch)
    violations, n = ingest.ingest_landed_files(spark, landed, smap, store)
    assert violations.count() == 9 and n == 0
    assert store.commit_ids() == []


def test_clean_load_commits_all_tables_with_continuing_ids(spark, inputs, scratch):
    landed, smap, _ = inputs
    clean = landed.where("file_name in ('U1_20240501_Temp2.tsv', 'U1_20240501_batch_phase.csv')")
    store = TableStore(spark, scratch)
    violations, n = ingest.ingest_landed_files(spark, clean, smap, store)
    assert violations.count() == 0 and n == 3
    assert store.read("readings").count() == 2
    assert [r["id"] for r in store.read("batch_phase").collect()] == [1]
    again, _ = ingest.ingest_landed_files(spark, clean, smap, store)
    assert {r["rule"] for r in again.collect()} == {"duplicate_key"}


def test_quarantine_keeps_first_arrival_and_reasons(spark, inputs):
    landed, smap, readings = inputs
    accepted, quarantine = ingest.quarantine_split(landed, readings, smap)
    acc = sorted((r["sensor"], r["ts"], r["value"]) for r in accepted.collect())
    assert ("temp1", dt.datetime(2024, 5, 1, 7), 30.5) in acc
    assert ("temp1", dt.datetime(2024, 5, 1, 7), 99.0) not in acc
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect())
    assert ("U1_20240502_Temp1.tsv", 2, "in_load") in reasons
    assert ("U1_20240501_PH2.tsv", 5, "in_store") in reasons
    assert ("U1_20240501_Temp3.tsv", 1, "unknown_kind") in reasons
    assert ("U1_20240501_PH1.tsv", 1, "missing_column") in reasons
    assert all(r[1] != 4 or r[0] != "U1_20240501_Temp1.tsv" for r in reasons)


def test_incremental_restart_equals_one_shot(spark, inputs, scratch):
    landed, smap, readings = inputs
    base = scratch + "-base"
    readings.write.parquet(f"{base}/readings.parquet")
    store = TableStore(spark, scratch, base=base)
    ingest.incremental_ingest(spark, landed, smap, store, files_per_group=2, stop_after_groups=1)
    first = len(store.commit_ids())
    assert first == 1
    out = ingest.incremental_ingest(spark, landed, smap, store, files_per_group=2)
    one_shot, _ = ingest.quarantine_split(landed, readings, smap)
    assert sorted(rows_of_spark(out)) == sorted(rows_of_spark(one_shot))
    names = [r["file_name"] for r in store.read_committed("loaded_files", ingest.LOADED_FILES_SCHEMA).collect()]
    assert len(names) == len(set(names)) == landed.select("file_name").distinct().count()
    ingest.incremental_ingest(spark, landed, smap, store, files_per_group=2)
    assert store.read_committed("readings").count() == out.count()


def test_store_commit_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1,)], "x int")
    store.commit({"t": df}, commit_id="c1")
    store.commit({"t": df}, commit_id="c1")
    assert store.read_committed("t", "x int").count() == 1


def test_nightly_run_stops_on_rejection_and_resumes(spark, inputs, scratch):
    landed, smap, readings = inputs
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(LoadRejected):
        nightly_run(spark, landed, smap, store, f"{scratch}/report.csv", f"{scratch}/series", "one")
    assert store.commit_ids() == []
    clean = landed.where("file_name in ('U1_20240501_Temp2.tsv', 'U1_20240501_batch_info.csv')").where("line_no < 4")
    out = {r["stage"]: r["rows_written"] for r in nightly_run(spark, clean, smap, store, f"{scratch}/report.csv", f"{scratch}/series", "one").collect()}
    assert out["ingest"] == 4 and set(out) == {"ingest", "summary", "differences"}
    again = {r["stage"]: r["rows_written"] for r in nightly_run(spark, clean, smap, store, f"{scratch}/report.csv", f"{scratch}/series", "one").collect()}
    assert again == out
    later = clean.where("file_name like '%Temp2.tsv'").selectExpr(
        "replace(file_name, '20240501', '20240503') as file_name", "line_no", "replace(line, '2024-05-01', '2024-05-03') as line", "received_at"
    )
    second = {r["stage"]: r["rows_written"] for r in nightly_run(spark, later, smap, store, f"{scratch}/report.csv", f"{scratch}/series", "two").collect()}
    assert second["ingest"] == 2
    assert store.read_committed("readings").select("source_file").distinct().count() == 2


def test_repeated_key_is_reported_for_a_broken_value(spark, inputs):
    _, smap, readings = inputs
    # Made-up lines: one key twice, once with an unreadable value.
    lines = ["timestamp\tvalue", "2024-05-01 09:00:00\tERR", "2024-05-01 09:00:00\t7.1"]
    landed = spark.createDataFrame([("U9_20240501_PH1.tsv", i + 1, x, R1) for i, x in enumerate(lines)], LANDED_LINES_SCHEMA)
    found = {(r["line_no"], r["rule"]) for r in ingest.landed_violations(landed, readings, smap).collect()}
    assert found == {(2, "bad_value"), (2, "duplicate_key"), (3, "duplicate_key")}


def test_loads_read_only_the_days_they_bring(spark, scratch):
    store = TableStore(spark, scratch)
    moments = [dt.datetime(2024, 5, d, h) for d in (1, 2, 9) for h in (0, 23)]
    rows = [("U1", "ph1", t, 7.0, "made.tsv", R1) for t in moments]
    store.commit({"readings": spark.createDataFrame(rows[:3], READINGS_SCHEMA)}, "a")
    store.commit({"readings": spark.createDataFrame(rows[3:], READINGS_SCHEMA)}, "b")
    store.commit({"readings": spark.createDataFrame([], READINGS_SCHEMA)}, "c")
    assert sorted(r["ts"] for r in store.read("readings").collect()) == moments
    assert [r["ts"] for r in store.read_commit("a", "readings").orderBy("ts").collect()] == moments[:3]

    some = store.read("readings", days=[dt.date(2024, 5, 2), dt.date(2024, 5, 4)])
    assert sorted(r["ts"] for r in some.collect()) == moments[2:4]
    assert {f.split("/")[-2] for f in some.inputFiles()} == {"day=2024-05-02"}
    assert store.read("readings", days=[]).isEmpty()

    over = TableStore(spark, f"{scratch}/over", base=f"{scratch}/base")
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{scratch}/base/readings.parquet")
    assert sorted(r["ts"] for r in over.read("readings", days=[dt.date(2024, 5, 2)]).collect()) == moments[2:4]
    assert over.read("readings", days=[]).isEmpty()


def test_new_interval_rows_continue_the_ids_in_time_order(spark):
    def file(name, header, *lines):
        return [(name, i + 1, line, R1) for i, line in enumerate([header, *lines])]

    info, phase = "StartDate\tEndDate\tBatchID", "StartDate\tEndDate\tBatchPhase"
    landed = file("U2_1_batch_info.csv", info, "2024-05-02 00:00:00\t2024-05-03 00:00:00\tKB2", "\t2024-05-03 00:00:00\tKB1")
    landed += file(
        "U1_1_batch_info.csv",
        info,
        "2024-05-02 00:00:00\t2024-05-03 00:00:00\tKB1",
        "2024-05-02 00:00:00\t\tKB9",
        "2024-05-02 00:00:00\t2024-05-03 00:00:00\tKB2",
        "2024-05-01 00:00:00\t2024-05-09 00:00:00\tNA",
    )
    landed += file("U1_1_batch_phase.csv", phase, "2024-05-02 00:00:00\t\tcultivation", "2024-05-01 00:00:00\t\tpreperation")
    stored = spark.createDataFrame([(7, "U1", None, None, "KA1"), (2, "U1", None, None, "KA2")], BATCH_INFO_SCHEMA)
    none = spark.createDataFrame([], BATCH_PHASE_SCHEMA)
    ids = ingest.assign_interval_ids(spark.createDataFrame(landed, LANDED_LINES_SCHEMA), stored, none)
    assert sorted(tuple(r) for r in ids.collect()) == [
        ("batch_info", "U1_1_batch_info.csv", 2, 11),
        ("batch_info", "U1_1_batch_info.csv", 3, 10),  # no end comes first
        ("batch_info", "U1_1_batch_info.csv", 4, 12),  # equal rows: the file name decides
        ("batch_info", "U1_1_batch_info.csv", 5, 9),
        ("batch_info", "U2_1_batch_info.csv", 2, 13),
        ("batch_info", "U2_1_batch_info.csv", 3, 8),  # no start comes first of all
        ("batch_phase", "U1_1_batch_phase.csv", 2, 2),
        ("batch_phase", "U1_1_batch_phase.csv", 3, 1),
    ]


def test_column_rules_name_the_broken_rows(spark):
    batches = [(1, "U1", None, None, "KA00010001"), (2, "U1", None, None, "KA000100012"), (3, "U1", None, None, None)]
    rows = [("U1", "ph1", R1, 7.0, "made.tsv", R1), ("U1", "ph1", None, 7.0, "made.tsv", R1), ("U1", "ph1", R1, None, "made.tsv", R1)]
    broken = ingest.check_column_constraints(
        spark.createDataFrame(batches, BATCH_INFO_SCHEMA),
        spark.createDataFrame([], BATCH_PHASE_SCHEMA),
        spark.createDataFrame(rows, READINGS_SCHEMA),
    )
    assert sorted((tuple(r) for r in broken.collect()), key=str) == [
        ("batch_info", 2, "batch_id_too_long", "KA000100012"),
        ("readings", None, "reading_missing", None),
        ("readings", None, "reading_missing", None),
    ]


def test_small_files_are_loaded_together(spark, inputs, scratch):
    _, smap, readings = inputs
    at = dt.datetime(2024, 7, 1)
    lines = [
        (f"U1_{k:08d}_Temp1.tsv", n, text, at + dt.timedelta(hours=k))
        for k in range(30)
        for n, text in ((1, "timestamp\tvalue"), (2, f"2024-07-01 00:{k:02d}:00\t30.5"))
    ]
    store = TableStore(spark, scratch)
    out = ingest.incremental_ingest(spark, spark.createDataFrame(lines, LANDED_LINES_SCHEMA), smap, store)
    assert out.count() == 30
    assert len(store.commit_ids()) == 1
