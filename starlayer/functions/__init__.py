"""Column expressions for typing raw warehouse text."""

from starlayer.functions.parse import (
    legacy_day_minute_year,
    lenient_int,
    null_flag,
    parse_day_month_year,
    year_to_date,
)

__all__ = [
    "legacy_day_minute_year",
    "lenient_int",
    "null_flag",
    "parse_day_month_year",
    "year_to_date",
]
