"""Scalar column functions shared by the staging and model layers."""

from quoteflow.functions.scalar import (
    SENTINELS,
    blank_numeric,
    date_name,
    iso_week,
    iso_weekday,
    is_month_end,
    json_map,
    log_ratio,
    normalize_symbols,
    parse_compact_timestamp,
    parse_date,
    period_start,
    relative_change,
    row_key,
    sentinel_numeric,
    utc_date,
)

__all__ = [
    "SENTINELS",
    "blank_numeric",
    "date_name",
    "iso_week",
    "iso_weekday",
    "is_month_end",
    "json_map",
    "log_ratio",
    "normalize_symbols",
    "parse_compact_timestamp",
    "parse_date",
    "period_start",
    "relative_change",
    "row_key",
    "sentinel_numeric",
    "utc_date",
]
