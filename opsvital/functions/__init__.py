"""Column expressions shared by the operators (all built-in Spark functions)."""

from opsvital.functions.expressions import (
    EPOCH_MS_LIMIT,
    epoch_ms_to_timestamp,
    flag,
    json_is_valid,
    json_key,
    ms_between,
    ms_to,
    safe_ratio,
    timestamp_ms_diff,
    utc_date,
    utc_hour,
    utc_hour_of_day,
)

__all__ = [
    "EPOCH_MS_LIMIT",
    "epoch_ms_to_timestamp",
    "flag",
    "json_is_valid",
    "json_key",
    "ms_between",
    "ms_to",
    "safe_ratio",
    "timestamp_ms_diff",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
]
