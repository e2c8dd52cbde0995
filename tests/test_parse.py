"""Typing raw text: lenient integers, day-month-year dates, years, legacy dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayer.functions.parse import (
    legacy_day_minute_year,
    lenient_int,
    lenient_score,
    null_flag,
    parse_day_month_year,
    year_to_date,
)

INT_CASES = [
    ("7", 7), (" 7 ", 7), ("+7", 7), ("7.0", 7), ("7.", 7), ("7.9", 7), ("-7.9", -7),
    ("+6", 6), ("9.0", 9), (" 1", 1), ("0 ", 0), ("-0", 0), ("007", 7),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
    ("1e2", None), ("0x10", None), ("1_000", None), ("", None), (" ", None), ("x", None),
    ("-", None), ("n/a", None), ("−7", None), ("1 000", None), (None, None),
]

DATE_CASES = [
    ("15-08-2021", dt.date(2021, 8, 15)), ("03-01-2020", dt.date(2020, 1, 3)),
    ("29-02-2020", dt.date(2020, 2, 29)), ("29-02-2021", None), ("31-02-2021", None),
    ("15-13-2021", None), ("00-01-2021", None), ("5-8-2021", None), ("2021-08-15", None),
    ("15/08/2021", None), (" 15-08-2021", None), ("15-08-2021 ", None), ("15-08-2021 x", None),
    (None, None),
]

LEGACY_CASES = [
    ("15-08-2021", dt.date(2021, 1, 15)), ("31-02-2021", dt.date(2021, 1, 31)),
    ("15-13-2021", dt.date(2021, 1, 15)), ("15-60-2021", None), ("32-01-2021", None),
    ("5-8-2021", None), (" 15-08-2021", None), (None, None),
]

YEAR_CASES = [
    ("1895", dt.date(1895, 1, 1)), ("2024", dt.date(2024, 1, 1)), ("95", None), (" 1895", None),
    ("1895.0", None), ("1895-11-17", None), ("", None), ("x", None), ("unknown", None), (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, cases, fn):
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_lenient_int(spark, ansi):
    assert _apply(spark, INT_CASES, lenient_int) == [e for _, e in INT_CASES]


def test_day_month_year(spark, ansi):
    assert _apply(spark, DATE_CASES, parse_day_month_year) == [e for _, e in DATE_CASES]


def test_legacy_day_minute_year(spark, ansi):
    assert _apply(spark, LEGACY_CASES, legacy_day_minute_year) == [e for _, e in LEGACY_CASES]


def test_year_to_date(spark, ansi):
    assert _apply(spark, YEAR_CASES, year_to_date) == [e for _, e in YEAR_CASES]


def test_null_flag(spark):
    assert _apply(spark, [("", 0), (None, 1), ("x", 0)], null_flag) == [0, 1, 0]


def test_scores_without_digits_before_the_point_are_zero(spark):
    cases = [(".5", 0), (".", 0), ("-.5", 0), ("+.", 0), (" .7 ", 0), ("2.", 2), ("-3.9", -3), ("", None), ("-", None), ("+", None), ("x", None), (".x", None), ("..", None), (None, None), ("3000000000", None)]
    df = spark.createDataFrame(cases, "t string, n int").select(lenient_score("t").alias("score"), "n", lenient_int("t").alias("strict"), "t")
    rows = df.collect()
    assert [r.score for r in rows] == [r.n for r in rows]
    assert [r.strict for r in rows if r.t and "." in r.t and not r.t.strip(" +-")[0].isdigit()] == [None] * 7
