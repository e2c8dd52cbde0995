"""Repeated rows. All rows are made up for these tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from starlayer.operators.conform import dedup_rows, dedup_stored_rows


def test_rows_stay_once_whatever_is_null(spark):
    made = [(None, "a", Decimal("1.5")), ("a", None, Decimal("1.5")), ("a", None, None), (None, None, None), ("", None, None), ("x", "y", Decimal(0))]
    rows = made + made[:4] + made[:2] + [(str(i), None, None) for i in range(50)]
    df = spark.createDataFrame(rows, "a string, b string, `c d` decimal(10,2)").repartition(3)
    found = Counter(map(tuple, dedup_stored_rows(df).collect()))
    assert found == Counter(map(tuple, dedup_rows(df).collect())) and len(found) == 56 and set(found.values()) == {1}
    assert dedup_stored_rows(df.filter("false")).collect() == []


def test_equal_numbers_of_other_bytes_are_repeats(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "x double")
    assert dedup_stored_rows(df).count() == 2


def test_unrepeated_rows_are_not_shuffled(spark):
    plan = dedup_stored_rows(spark.range(1000).selectExpr("id", "cast(id as string) s"))._jdf.queryExecution().executedPlan().toString()
    once = plan.split("Union")[1].split("HashAggregate")[0]
    assert "BroadcastHashJoin" in once and "hashpartitioning" not in once
