"""Scalar column functions: parsing and formatting of raw text fields."""

from daymart.functions.parsing import (
    date_literal,
    day_to_epoch_seconds,
    file_month,
    format_day,
    format_epoch_seconds,
    is_usable_pickup,
    parse_integer,
    parse_month_day_year,
    parse_timestamp,
    pickup_day,
    pickup_day_text,
    pickup_problem,
    timestamp_to_day,
)

__all__ = [
    "date_literal",
    "day_to_epoch_seconds",
    "file_month",
    "format_day",
    "format_epoch_seconds",
    "is_usable_pickup",
    "parse_integer",
    "parse_month_day_year",
    "parse_timestamp",
    "pickup_day",
    "pickup_day_text",
    "pickup_problem",
    "timestamp_to_day",
]
