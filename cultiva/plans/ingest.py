"""Loading landed files into the stored tables, with validation and quarantine.

* ``coerce_types`` turns scanned sensor text into typed readings and marks
  lines that cannot be converted.
* ``landed_violations`` validates a whole load; ``ingest_landed_files``
  writes nothing unless it is clean, then commits readings and interval
  rows together.
* ``quarantine_ingest`` instead accepts every valid new reading and sets the
  rest aside with a reason; ``incremental_ingest`` applies it file group by
  file group, committing each group with the names of its files so a
  restart skips what was loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cultiva.functions.labels import normalize_missing as normalize_id
from cultiva.functions.parsing import parse_timestamp, parse_value
from cultiva.operators.joins import broadcast_if_small
from cultiva.operators.numbering import sequential_ids
from cultiva.session import scratch_path
from cultiva.sources import fs
from cultiva.sources import landed as L
from cultiva.sources.store import TableStore

KEY = ["unit", "sensor", "ts"]
MAX_BATCH_ID_LENGTH = 10
LANDED_KEY_BROADCAST_ROWS = 5_000_000
#: Lines that a group of landed files holds on average.  Each group costs a pass over the stored readings of its days and a commit.
LINES_PER_GROUP = 500_000


def coerce_types(landed: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Scanned sensor lines of routed files with parsed ts and value and a violation label."""
    scanned = L.scan_sensor_files(landed, sensor_map)
    routes = L.route_files(landed, sensor_map).where("routed").select("file_name", F.col("sensor"))
    rows = scanned.join(broadcast_if_small(routes, L.HEADER_BROADCAST_ROWS), "file_name", "inner")
    ts = parse_timestamp("timestamp")
    val = parse_value("value")
    return rows.select(
        "file_name",
        "line_no",
        "unit",
        "sensor",
        ts.alias("ts"),
        val.alias("value"),
        F.when(ts.isNull(), F.lit("bad_timestamp")).when(val.isNull(), F.lit("bad_value")).alias("violation"),
        "received_at",
        "line",
    )


def normalize_missing(batches: DataFrame, landed: DataFrame) -> DataFrame:
    """Batch ids of stored and landed batch rows with missing tokens mapped to NULL."""
    stored = batches.select(
        F.lit("stored").alias("source"),
        F.col("id").cast("long").alias("id"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        "unit",
        normalize_id("batch_id").alias("batch_id"),
    )
    fresh = L.scan_batch_info_files(landed).select(
        F.lit("landed").alias("source"),
        F.lit(None).cast("long").alias("id"),
        "file_name",
        "line_no",
        "unit",
        normalize_id("batch_id").alias("batch_id"),
    )
    return stored.unionByName(fresh)


def _stored_hits(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct landed keys that already occur in stored readings.

    The stored readings are first narrowed to the (unit, day) pairs the load
    touches (a small broadcast set, which also prunes a store partitioned by
    day), then semi-joined with the landed keys, broadcast when a count shows
    they are small.  The store is never shuffled whole.
    """
    k = keys.select(*KEY).distinct()
    days = broadcast_if_small(k.select("unit", F.to_date("ts").alias("_day")).distinct(), LANDED_KEY_BROADCAST_ROWS)
    near = readings.select(*KEY).withColumn("_day", F.to_date("ts")).join(days, ["unit", "_day"], "left_semi").drop("_day")
    hits = near.join(broadcast_if_small(k, LANDED_KEY_BROADCAST_ROWS), KEY, "left_semi")
    return hits.distinct()


def check_cross_load_duplicates(landed: DataFrame, readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Valid landed sensor lines whose key is already stored ('in_store') or repeats in the load ('in_load')."""
    ok = coerce_types(landed, sensor_map).where(F.col("violation").isNull())
    return _duplicate_lines(ok, readings)


def _duplicate_lines(ok: DataFrame, readings: DataFrame) -> DataFrame:
    hits = _stored_hits(readings, ok).withColumn("_stored", F.lit(True))
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    d = ok.join(hits, KEY, "left").withColumn("_n", n)
    reason = F.when(F.col("_stored"), F.lit("in_store")).when(F.col("_n") > 1, F.lit("in_load"))
    return d.where(reason.isNotNull()).select("file_name", "line_no", "unit", "sensor", "ts", reason.alias("reason"))


def check_column_constraints(batches: DataFrame, phases: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored rows breaking the column rules: batch ids over ten characters, readings without ts or value."""
    long_ids = batches.where(F.length("batch_id") > MAX_BATCH_ID_LENGTH).select(
        F.lit("batch_info").alias("table_name"),
        F.col("id").cast("long").alias("row_id"),
        F.lit("batch_id_too_long").alias("rule"),
        F.col("batch_id").alias("detail"),
    )
    missing = readings.where(F.col("ts").isNull() | F.col("value").isNull()).select(
        F.lit("readings").alias("table_name"),
        F.lit(None).cast("long").alias("row_id"),
        F.lit("reading_missing").alias("rule"),
        F.lit(None).cast("string").alias("detail"),
    )
    return long_ids.unionByName(missing)


def _interval_rows(landed: DataFrame) -> DataFrame:
    """Landed batch and phase lines with parsed bounds: table_name, file_name, line_no, unit, start, end, label."""
    bi = L.scan_batch_info_files(landed).select(
        F.lit("batch_info").alias("table_name"),
        "file_name",
        "line_no",
        "unit",
        "start_date",
        "end_date",
        normalize_id("batch_id").alias("label"),
        F.col("batch_id").alias("raw_label"),
    )
    bp = L.scan_batch_phase_files(landed).select(
        F.lit("batch_phase").alias("table_name"),
        "file_name",
        "line_no",
        "unit",
        "start_date",
        "end_date",
        F.col("batch_phase").alias("label"),
        F.col("batch_phase").alias("raw_label"),
    )
    return bi.unionByName(bp)


def _max_id(df: DataFrame) -> int:
    v = df.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def load_interval_rows(landed: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """New batch and phase rows from landed interval files with ids continuing the stored ones.

    Ids follow parsed start, end and the scanned label (NULLs first), then file name and
    line number, from max(stored id) + 1 within each table.
    """
    rows = _interval_rows(landed).select(
        "table_name",
        "file_name",
        "line_no",
        "unit",
        parse_timestamp("start_date").alias("start_date"),
        parse_timestamp("end_date").alias("end_date"),
        "label",
        "raw_label",
    )
    order = ["start_date", "end_date", "raw_label", "file_name", "line_no"]
    parts = []
    for name, stored in (("batch_info", batches), ("batch_phase", phases)):
        part = sequential_ids(rows.where(F.col("table_name") == name), order, _max_id(stored))
        parts.append(part)
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "id", "unit", "start_date", "end_date", "label", "file_name", "line_no")


def interval_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New interval rows as rows of ``batch_info`` and of ``batch_phase``."""
    batches, phases = (
        rows.where(F.col("table_name") == table).select("id", "unit", "start_date", "end_date", F.col("label").alias(label))
        for table, label in (("batch_info", "batch_id"), ("batch_phase", "batch_phase"))
    )
    return batches, phases


def assign_interval_ids(landed: DataFrame, batches: DataFrame, phases: DataFrame) -> DataFrame:
    """Ids for new landed batch and phase rows: table_name, file_name, line_no, id."""
    return load_interval_rows(landed, batches, phases).select("table_name", "file_name", "line_no", "id")


def landed_violations(landed: DataFrame, readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Every rule broken by the landed files: file_name, line_no, rule.

    unknown_kind and missing_column are reported on line 1 and skip the file;
    bad_timestamp, bad_value, duplicate_key and id_too_long on data lines.
    """
    h = L.headers(landed)
    kinds = broadcast_if_small(sensor_map.select(F.col("file_suffix").alias("kind"), F.lit(True).alias("_sensor")), 10_000)
    h = h.join(kinds, "kind", "left")
    is_sensor = F.coalesce(F.col("_sensor"), F.lit(False))
    known = is_sensor | F.col("kind").isin(*L.INTERVAL_KINDS)
    complete = (
        F.when(is_sensor, L.has_columns("header", L.SENSOR_COLUMNS))
        .when(F.col("kind") == "batch_info", L.has_columns("header", L.BATCH_INFO_COLUMNS))
        .otherwise(L.has_columns("header", L.BATCH_PHASE_COLUMNS))
    )
    rule = F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_kind")).when(~complete, F.lit("missing_column"))
    file_rules = h.select("file_name", F.lit(1).alias("line_no"), rule.alias("rule")).where(F.col("rule").isNotNull())

    c = coerce_types(landed, sensor_map)
    line_rules = c.select(
        "file_name",
        "line_no",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("ts").isNull(), F.lit("bad_timestamp")),
                    F.when(F.col("value").isNull(), F.lit("bad_value")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )
    dups = _duplicate_lines(c.where(F.col("ts").isNotNull()), readings).select(
        "file_name", "line_no", F.lit("duplicate_key").alias("rule")
    )
    iv = _interval_rows(landed)

    def bad_time(col):
        return F.col(col).isNotNull() & (F.col(col) != "") & parse_timestamp(col).isNull()

    iv_rules = iv.select(
        "file_name",
        "line_no",
        F.explode(
            F.filter(
                F.array(
                    F.when(bad_time("start_date") | bad_time("end_date"), F.lit("bad_timestamp")),
                    F.when(
                        (F.col("table_name") == "batch_info") & (F.length("raw_label") > MAX_BATCH_ID_LENGTH),
                        F.lit("id_too_long"),
                    ),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )
    return file_rules.unionByName(line_rules).unionByName(dups).unionByName(iv_rules)


def landed_days(landed: DataFrame, sensor_map: DataFrame) -> list[dt.date]:
    """Calendar days that landed sensor lines have readings of."""
    lines = coerce_types(landed, sensor_map).where("ts is not null")
    return [r[0] for r in lines.select(F.to_date("ts")).distinct().collect()]  # bounded by the calendar


def new_readings(landed: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Valid landed sensor lines as readings rows, stamped with their file and arrival time."""
    return coerce_types(landed, sensor_map).where(F.col("violation").isNull()).select(
        "unit",
        "sensor",
        "ts",
        "value",
        F.col("file_name").alias("source_file"),
        F.col("received_at").alias("loaded_at"),
    )


def ingest_landed_files(
    spark: SparkSession,
    landed: DataFrame,
    sensor_map: DataFrame,
    store: TableStore,
    commit_id: str | None = None,
) -> tuple[DataFrame, int]:
    """Validate the whole load; when it is clean commit readings, batch and phase rows at once.

    Returns the violations, materialised before any write so that reading
    them later does not see the new rows, and the number of rows written
    (0 when the load was rejected).
    """
    violations = landed_violations(landed, store.read("readings", days=landed_days(landed, sensor_map)), sensor_map).checkpoint(eager=True)
    if not violations.isEmpty():
        return violations, 0
    readings = new_readings(landed, sensor_map).checkpoint(eager=True)
    intervals = load_interval_rows(landed, store.read("batch_info"), store.read("batch_phase")).checkpoint(eager=True)
    batches, phases = interval_tables(intervals)
    n = readings.count() + intervals.count()
    store.commit({"readings": readings, "batch_info": batches, "batch_phase": phases}, commit_id=commit_id)
    return violations, n


def load_interval_files(spark: SparkSession, landed: DataFrame, store: TableStore) -> DataFrame:
    """Append landed batch and phase rows to the store with new ids and normalised batch ids."""
    rows = load_interval_rows(landed, store.read("batch_info"), store.read("batch_phase")).checkpoint(eager=True)
    batches, phases = interval_tables(rows)
    store.commit({"batch_info": batches, "batch_phase": phases})
    return rows.select("table_name", "id", "unit", "start_date", "end_date", "label")


def quarantine_split(landed: DataFrame, readings: DataFrame, sensor_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted new readings and the quarantine of rejected lines (file_name, line_no, line, reason).

    Valid lines whose key is stored are 'in_store'; among the rest sharing a
    key the first by received_at, file_name, line_no is accepted and the
    others are 'in_load'.  Header lines of files rejected whole are
    quarantined as unknown_kind or missing_column.
    """
    c = coerce_types(landed, sensor_map).checkpoint(eager=True)
    ok = c.where(F.col("violation").isNull())
    hits = _stored_hits(readings, ok).withColumn("_stored", F.lit(True))
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy("received_at", "file_name", "line_no"))
    d = ok.join(hits, KEY, "left").withColumn("_first", first == 1)
    reason = F.when(F.col("_stored").isNotNull(), F.lit("in_store")).when(~F.col("_first"), F.lit("in_load"))
    # Both results come from this one pass over the stored readings.
    d = d.withColumn("reason", reason).checkpoint(eager=True)
    accepted = d.where(F.col("reason").isNull()).select(
        "unit",
        "sensor",
        "ts",
        "value",
        F.col("file_name").alias("source_file"),
        F.col("received_at").alias("loaded_at"),
    )
    rejected_dup = d.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    rejected_bad = c.where(F.col("violation").isNotNull()).select(
        "file_name", "line_no", "line", F.col("violation").alias("reason")
    )
    header_rules = _sensor_file_rejections(landed, sensor_map)
    quarantine = rejected_bad.unionByName(rejected_dup).unionByName(header_rules)
    return accepted, quarantine


def _sensor_file_rejections(landed: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Line 1 of non-interval files rejected whole: unknown_kind or missing_column."""
    h = L.headers(landed).where(F.col("kind").isNull() | ~F.col("kind").isin(*L.INTERVAL_KINDS))
    kinds = broadcast_if_small(sensor_map.select(F.col("file_suffix").alias("kind"), F.lit(True).alias("_sensor")), 10_000)
    h = h.join(kinds, "kind", "left")
    reason = F.when(F.col("_sensor").isNull(), F.lit("unknown_kind")).when(
        ~L.has_columns("header", L.SENSOR_COLUMNS), F.lit("missing_column")
    )
    first_lines = landed.where(F.col("line_no") == 1).select("file_name", "line").dropDuplicates(["file_name"])
    return (
        h.select("file_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .join(first_lines, "file_name")
        .select("file_name", F.lit(1).alias("line_no"), "line", "reason")
    )


QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"
LOADED_FILES_SCHEMA = "file_name string, received_at timestamp_ntz"


def quarantine_ingest(spark: SparkSession, landed: DataFrame, sensor_map: DataFrame, store: TableStore) -> DataFrame:
    """Commit accepted readings and the quarantine together; return the accepted readings."""
    stored = store.read("readings", days=landed_days(landed, sensor_map))
    accepted, quarantine = quarantine_split(landed, stored, sensor_map)
    accepted = accepted.checkpoint(eager=True)
    store.commit({"readings": accepted, "quarantine": quarantine})
    return accepted


def file_groups(landed: DataFrame, files_per_group: int) -> DataFrame:
    """file_name with its group number: files in order of received_at, then file_name, ``files_per_group`` at a time."""
    files = landed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    numbered = sequential_ids(files, ["received_at", "file_name"], 0, "_n")
    return numbered.select("file_name", "received_at", F.floor((F.col("_n") - 1) / files_per_group).cast("long").alias("group"))


def incremental_ingest(
    spark: SparkSession,
    landed: DataFrame,
    sensor_map: DataFrame,
    store: TableStore,
    files_per_group: int | None = None,
    stop_after_groups: int | None = None,
) -> DataFrame:
    """Load landed files group by group in arrival order; each commit records its file names.

    A rerun reads the recorded names and skips those files, so a run that
    stopped anywhere resumes where it stopped and no file is loaded twice.
    By default a group has as many files as hold ``LINES_PER_GROUP`` lines on average.
    ``stop_after_groups`` ends the run early (for restart drills).  Returns
    all readings appended by such loads.
    """
    done = store.read_committed("loaded_files", LOADED_FILES_SCHEMA).select("file_name")
    todo = landed.join(done, "file_name", "left_anti")
    if files_per_group is None:
        n = todo.agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")).first()
        files_per_group = max(1, n["files"] * LINES_PER_GROUP // max(1, n["lines"]))
    groups = file_groups(todo, files_per_group).checkpoint(eager=True)
    n_groups = groups.agg(F.max("group")).first()[0]
    if n_groups is None:
        return store.read_committed("readings")
    # Each group's lines lie in a folder of their own, so that a group reads no others.
    by_group = scratch_path(spark, "landed-groups")
    lines = todo.join(broadcast_if_small(groups.select("file_name", "group"), L.HEADER_BROADCAST_ROWS), "file_name")
    lines.repartitionByRange("group", "file_name", "line_no").write.partitionBy("group").parquet(by_group)
    staged = spark.read.schema(lines.schema).parquet(by_group)
    start = len(store.commit_ids())
    for g in range(int(n_groups) + 1):
        if stop_after_groups is not None and g >= stop_after_groups:
            break
        names = groups.where(F.col("group") == g).select("file_name", "received_at")
        part = staged.where(F.col("group") == g).drop("group")
        stored = store.read("readings", days=landed_days(part, sensor_map))
        accepted, quarantine = quarantine_split(part, stored, sensor_map)
        store.commit(
            {"readings": accepted, "quarantine": quarantine, "loaded_files": names},
            commit_id=f"{start + g:010d}",
        )
    fs.delete_own_folder(spark, by_group)
    return store.read_committed("readings")
