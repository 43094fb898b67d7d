"""Scalar column expressions shared by the plans: text cleaning, calendar
arithmetic and exact rounding.  All are compositions of built-in functions."""

from patronage.functions.calendar import (
    WEEKDAY_NAMES,
    after_year,
    as_date,
    in_year,
    padded_month_name,
    sunday_week_number,
    weekday_name,
    whole_minutes_between,
)
from patronage.functions.numbers import (
    decimal_half_up,
    exact_ratio,
    integer_percentage,
    percentage_half_up,
    ratio_half_up,
)
from patronage.functions.text import (
    is_missing_text,
    is_null_word,
    parse_datetime_text,
    parse_distance_km,
    parse_duration_minutes,
    parse_measure,
    replace_sentinels,
    split_list,
    strip,
    token_id,
)

__all__ = [
    "WEEKDAY_NAMES",
    "after_year",
    "as_date",
    "decimal_half_up",
    "exact_ratio",
    "in_year",
    "integer_percentage",
    "is_missing_text",
    "is_null_word",
    "padded_month_name",
    "parse_datetime_text",
    "parse_distance_km",
    "parse_duration_minutes",
    "parse_measure",
    "percentage_half_up",
    "ratio_half_up",
    "replace_sentinels",
    "split_list",
    "strip",
    "sunday_week_number",
    "token_id",
    "weekday_name",
    "whole_minutes_between",
]
