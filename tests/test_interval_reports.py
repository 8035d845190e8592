"""Interval reports on built rows with overlaps, copies, touching rows and broken bounds."""

import datetime as dt

from cultiva.plans import interval_reports as ir
from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA


def t(h, m=0):
    return dt.datetime(2024, 4, 1, h, m)


BATCHES = [
    (1, "U", t(10), t(11), "KA00010001"),
    (2, "U", t(10), t(11), "KA00010001"),
    (3, "U", t(10, 30), t(12), "TEST_9"),
    (4, "U", t(11), t(11, 30), None),
    (5, "U", t(12), t(11), "KA00010002"),
    (6, "V", t(10), None, "KA00020001"),
]
PHASES = [
    (10, "U", t(13), t(13, 30), "cultivation"),
    (11, "U", None, t(10, 10), "cultivation"),
    (12, "U", t(10, 45), t(12, 30), "cultivation"),
    (13, "V", t(10, 5), t(10, 20), "preperation"),
]


def test_overlapping_batches(spark):
    b = spark.createDataFrame(BATCHES, BATCH_INFO_SCHEMA)
    got = sorted(tuple(r) for r in ir.overlapping_batches(b).collect())
    assert got == [
        ("U", 1, 2, 3600, True),
        ("U", 1, 3, 1800, False),
        ("U", 2, 3, 1800, False),
        ("U", 3, 4, 1800, False),
    ]


def test_orphans_and_overruns(spark):
    b = spark.createDataFrame(BATCHES, BATCH_INFO_SCHEMA)
    p = spark.createDataFrame(PHASES, BATCH_PHASE_SCHEMA)
    orphans = sorted((r["id"], r["reason"]) for r in ir.orphan_phases(b, p).collect())
    assert orphans == [(10, "no_batch"), (11, "null_start"), (13, "no_batch")]
    over = sorted((r["batch_row_id"], r["phase_row_id"], r["overrun_seconds"]) for r in ir.phases_outlasting_batch(b, p).collect())
    assert over == [(1, 12, 5400), (2, 12, 5400), (3, 12, 1800)]


def test_runs_and_kinds(spark):
    b = spark.createDataFrame(BATCHES, BATCH_INFO_SCHEMA)
    runs = sorted(tuple(r) for r in ir.coalesce_unit_runs(b).collect())
    assert runs == [("U", t(10), t(12), 3)]
    kinds = {r["unit"]: tuple(r)[1:] for r in ir.batch_kind_counts(b).collect()}
    assert kinds == {"U": (3, 1, 1, 2), "V": (1, 0, 0, 1)}


def test_batch_phase_summary(spark):
    b = spark.createDataFrame(BATCHES, BATCH_INFO_SCHEMA)
    p = spark.createDataFrame(PHASES, BATCH_PHASE_SCHEMA)
    got = sorted(tuple(r) for r in ir.batch_phase_summary(b, p).collect())
    assert got == [
        (1, "U", "KA00010001", "production", 3600, 0, 6300, 1),
        (2, "U", "KA00010001", "production", 3600, 0, 6300, 1),
        (3, "U", "TEST_9", "test", 5400, 0, 6300, 1),
        (4, "U", None, "idle", 1800, 0, 0, 0),
    ]
