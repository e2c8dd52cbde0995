"""Typing of raw text that never fails a job.

Raw league files carry scores such as ' 1', '2.0', 'x' or '-', dates in
several shapes and years such as 'yyyy.0'. These expressions give the typed
value or NULL, independent of the session's ANSI setting, and stay inside
Spark's generated code (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line break.
# Text accepted as an integer after trimming spaces: optional sign, digits,
# optional fractional part. The integer part is kept, truncated toward zero.
LENIENT_INT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# A score without digits before the point, which counts as 0.
BARE_POINT_PATTERN = r"^[+-]?\.[0-9]*\z"
# A match day written as two-digit day, two-digit month, four-digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# The day-minute-year reading of the original typing step: minutes 00 to 59.
DAY_MINUTE_YEAR_PATTERN = r"^[0-9]{2}-[0-5][0-9]-[0-9]{4}\z"
# A year: exactly four digits.
YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer part of a trimmed numeric text; NULL for anything else or out of range."""
    text = F.trim(_col(c))
    integer_part = F.regexp_replace(text, r"\.[0-9]*\z", "")
    return F.when(text.rlike(LENIENT_INT_PATTERN), integer_part.try_cast("int")).cast("int")


def lenient_score(c: Column | str) -> Column:
    """Integer part of a trimmed score text, 0 if only the point and what follows it are given; NULL for anything else."""
    return F.coalesce(lenient_int(c), F.when(F.trim(_col(c)).rlike(BARE_POINT_PATTERN), 0))


def parse_day_month_year(c: Column | str) -> Column:
    """A real calendar day written exactly as dd-MM-yyyy; NULL otherwise."""
    text = _col(c)
    return F.when(
        text.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(text, "dd-MM-yyyy")
    ).cast("date")


def legacy_day_minute_year(c: Column | str) -> Column:
    """The original dd-mm-yyyy reading, where the middle field means minutes.

    The result is that day in January of the year; the day must exist in
    January and the minutes must lie in 00..59.
    """
    text = _col(c)
    january_day = F.concat(F.substring(text, 7, 4), F.lit("-01-"), F.substring(text, 1, 2))
    return F.when(
        text.rlike(DAY_MINUTE_YEAR_PATTERN), F.try_to_date(january_day, "yyyy-MM-dd")
    ).cast("date")


def year_to_date(c: Column | str) -> Column:
    """1 January of a year written as exactly four digits; NULL otherwise."""
    text = _col(c)
    return F.when(
        text.rlike(YEAR_PATTERN), F.try_to_date(F.concat(text, F.lit("-01-01")), "yyyy-MM-dd")
    ).cast("date")


def null_flag(c: Column | str) -> Column:
    """1 when the value is NULL, else 0. An empty string is not NULL."""
    return F.when(_col(c).isNull(), 1).otherwise(0)
