"""Column expressions shared by the operators: labels, time and text rules."""

from cultiva.functions.labels import (
    MISSING_TOKENS,
    batch_kind,
    is_missing,
    is_production,
    normalize_missing,
)
from cultiva.functions.timecols import (
    as_instant,
    epoch_seconds,
    format_duration,
    from_instant,
    interval_seconds,
    minute_of,
    nearest_minute,
    seconds_between,
    time_bin,
    truncate_minute,
    whole_seconds,
)

__all__ = [
    "MISSING_TOKENS",
    "as_instant",
    "batch_kind",
    "epoch_seconds",
    "format_duration",
    "from_instant",
    "interval_seconds",
    "is_missing",
    "is_production",
    "minute_of",
    "nearest_minute",
    "normalize_missing",
    "seconds_between",
    "time_bin",
    "truncate_minute",
    "whole_seconds",
]
