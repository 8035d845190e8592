"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("readings", "batch_info", "batch_phase", "landed_lines", "sensor_map")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str | Path):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.timedelta):
        return ("td", round(v.total_seconds(), 6))
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 6):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x, digits) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6):
    cols, want = rows_of_duck(con, sql, digits)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df, digits)
    cg, cw = Counter(got), Counter(want)
    if cg != cw and _close_enough(list((cg - cw).elements()), list((cw - cg).elements())):
        return len(got)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        lack = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}; only in spark {extra}; only in sql {lack}"
        )
    return len(got)


def _fields_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 2e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_fields_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_enough(extra: list, lack: list) -> bool:
    """True when the unmatched rows pair up one to one with floats equal up to rounding."""
    if len(extra) != len(lack):
        return False

    def key(r):
        return tuple(repr(x) for x in r if not isinstance(x, float))

    extra = sorted(extra, key=key)
    lack = sorted(lack, key=key)
    pool = list(lack)
    for r in extra:
        for i, c in enumerate(pool):
            if len(c) == len(r) and all(_fields_close(x, y) for x, y in zip(r, c)):
                pool.pop(i)
                break
        else:
            return False
    return True
