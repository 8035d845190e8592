"""A small hand-built process day with known answers (all times on 2024-03-01, one unit)."""

from __future__ import annotations

import datetime as dt

UNIT = "U1"
DAY = dt.date(2024, 3, 1)


def t(hms: str) -> dt.datetime:
    parts = [int(x) for x in hms.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return dt.datetime(2024, 3, 1, *parts)


BATCHES = [
    (1, UNIT, t("10:00"), t("10:10"), "LOT_A"),
    (2, UNIT, t("10:10"), t("10:20"), None),
    (3, UNIT, t("10:20"), t("10:30"), "TEST_1"),
    (4, UNIT, t("10:30"), t("10:40"), "LOT_B"),
    (5, UNIT, t("10:40"), t("10:59"), "LOT_C"),
]
PHASES = [
    (1, UNIT, t("10:00"), t("10:02"), "preperation"),
    (2, UNIT, t("10:02"), t("10:10"), "cultivation"),
    (3, UNIT, t("10:12"), t("10:15"), "cultivation"),
    (4, UNIT, t("10:20"), t("10:22"), "preperation"),
    (5, UNIT, t("10:22"), t("10:30"), "cultivation"),
    (6, UNIT, t("10:32"), t("10:40"), "cultivation"),
    (7, UNIT, t("10:42"), t("10:44"), "cultivation"),
    (8, UNIT, t("10:50"), t("10:53"), "cultivation"),
]
_READ = {
    "temp1": [("10:01:50", 1), ("10:04:29", 2), ("10:04:30", 3), ("10:05:10", 4), ("10:10:00", 7)],
    "temp2": [("10:02:00", 10), ("10:05:00", 20), ("10:10:00", 30), ("10:10:01", 99)],
    "ph1": [("10:02:05", 6), ("10:05:05", 7)],
    "ph2": [("10:02:10", 6.5), ("10:05:10", 8)],
}
for _s in _READ:
    _READ[_s] = _READ[_s] + [("10:13:00", 5), ("10:25:00", 5), ("10:43:00", 1), ("10:51:00", 2)]
    if _s != "ph2":
        _READ[_s] = _READ[_s] + [("10:35:00", 5)]

LOADED = dt.datetime(2024, 3, 2)
READINGS = [
    (UNIT, s, t(hms), float(v), f"{UNIT}_20240301_{s}.tsv", LOADED) for s, rows in _READ.items() for hms, v in rows
]


def frames(spark):
    from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA, READINGS_SCHEMA

    return (
        spark.createDataFrame(READINGS, READINGS_SCHEMA),
        spark.createDataFrame(BATCHES, BATCH_INFO_SCHEMA),
        spark.createDataFrame(PHASES, BATCH_PHASE_SCHEMA),
    )
