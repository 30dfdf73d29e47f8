"""Column expressions shared by the reports and cleaning jobs."""

from shoplens.functions.calendar import (
    age_class,
    age_in_years,
    label_period,
    parse_date,
    serial_to_date,
    sunday_week,
)
from shoplens.functions.missing import MISSING_TOKENS, is_missing, normalize_missing
from shoplens.functions.numbers import floor_div, parse_currency, pct, ratio, round_half_up_2

__all__ = [
    "MISSING_TOKENS",
    "age_class",
    "age_in_years",
    "floor_div",
    "is_missing",
    "label_period",
    "normalize_missing",
    "parse_currency",
    "parse_date",
    "pct",
    "ratio",
    "round_half_up_2",
    "serial_to_date",
    "sunday_week",
]
