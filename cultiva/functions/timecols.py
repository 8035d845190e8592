"""Zone-free time arithmetic on ``TIMESTAMP_NTZ`` columns.

Spark's ``date_trunc`` and ``timestampdiff`` go through the session time
zone even for zone-free input, so a clock change in the session zone would
shift minutes.  Everything here uses only NTZ subtraction, interval
addition and field extraction, which never consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def interval_seconds(iv: str | Column) -> Column:
    """A day-time interval as exact seconds, a ``decimal(18,6)``.

    Eighteen digits cover about 31,000 years either way at microsecond
    precision while keeping Spark's compact (long-backed) decimal, which is
    much faster than the wide form.
    """
    return _col(iv).cast("decimal(18,6)")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp, exact to the microsecond."""
    return interval_seconds(_col(ts) - _epoch())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double (NULL when either is NULL)."""
    return interval_seconds(_col(end) - _col(start)).cast("double")


def whole_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-free timestamp (fraction dropped toward zero), a ``bigint``."""
    return (_col(ts) - _epoch()).cast("long")


def time_bin(ts: str | Column, width_seconds: int) -> Column:
    """Index of the fixed-width time bin holding ``ts``: floor(whole seconds / width).

    Computed on whole seconds as ``bigint``, which keeps the hot path of the
    range joins free of decimal arithmetic.  The bin is monotone in ``ts``,
    which is all the binned joins need: a point between two bounds always
    has a bin between theirs.
    """
    return F.floor(whole_seconds(ts) / F.lit(float(width_seconds))).cast("long")


def truncate_minute(ts: str | Column) -> Column:
    """``ts`` with seconds and fraction dropped, as ``TIMESTAMP_NTZ``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def nearest_minute(ts: str | Column) -> Column:
    """The nearest whole minute, ties rounding up: ``ts + 30 s`` truncated to the minute.

    Minute ``m`` covers ``[m - 30 s, m + 30 s)``, so 10:04:29.999999 gives
    10:04 and 10:04:30 gives 10:05.
    """
    return truncate_minute(_col(ts) + F.expr("INTERVAL 30 SECONDS"))


def minute_of(ts: str | Column, mode: str = "nearest") -> Column:
    """Minute label of ``ts``: ``'nearest'`` (half up) or ``'truncate'``."""
    if mode == "nearest":
        return nearest_minute(ts)
    if mode == "truncate":
        return truncate_minute(ts)
    raise ValueError(f"unknown minute mode {mode!r}; use 'nearest' or 'truncate'")


def format_duration(seconds: str | Column) -> Column:
    """Render whole seconds as ``'<d> days <hh>:<mm>:<ss>'``, e.g. ``'0 days 21:28:00'``."""
    s = _col(seconds).cast("long")
    return F.format_string(
        "%d days %02d:%02d:%02d",
        F.floor(s / 86400),
        F.floor(F.pmod(s, F.lit(86400)) / 3600),
        F.floor(F.pmod(s, F.lit(3600)) / 60),
        F.pmod(s, F.lit(60)),
    )


def as_instant(ts: str | Column) -> Column:
    """The ``TIMESTAMP`` instant whose UTC wall clock equals the zone-free ``ts`` (no session zone involved)."""
    return F.timestamp_micros((epoch_seconds(ts) * F.lit(1_000_000)).cast("long"))


def from_instant(ts: str | Column) -> Column:
    """Inverse of ``as_instant``: the zone-free wall clock of an instant in UTC."""
    secs = (F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(secs=secs)
