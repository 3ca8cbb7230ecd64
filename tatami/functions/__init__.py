"""Column expressions shared by the operators."""

from tatami.functions.dates import (
    month_key,
    month_name,
    month_start,
    months_between_keys,
    parse_sheet_date,
    utc_date,
    week_start,
    year_key,
)
from tatami.functions.text import (
    blank_to_null,
    clean_header_name,
    hours_from_minutes,
    leader_headline_text,
    months_label,
    utc_label,
)

__all__ = [
    "blank_to_null",
    "clean_header_name",
    "hours_from_minutes",
    "leader_headline_text",
    "month_key",
    "month_name",
    "month_start",
    "months_between_keys",
    "months_label",
    "parse_sheet_date",
    "utc_date",
    "utc_label",
    "week_start",
    "year_key",
]
