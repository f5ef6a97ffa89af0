"""Column -> Column functions used by the study's jobs (all JVM-side)."""

from areapanel.functions.scalar import (
    active_years,
    change_label,
    decimal_text,
    iso_year,
    null_nan,
    percent_change,
    round_half_even,
    strip_text,
    whole_number_text,
    year_range,
    year_start_date,
)

__all__ = [
    "active_years",
    "change_label",
    "decimal_text",
    "iso_year",
    "null_nan",
    "percent_change",
    "round_half_even",
    "strip_text",
    "whole_number_text",
    "year_range",
    "year_start_date",
]
