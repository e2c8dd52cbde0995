"""Rows that repeat another in every column."""

from __future__ import annotations

from starlayer.plans import matches


def test_only_possible_repeats_are_compared(spark):
    raw = spark.createDataFrame([("a", None), ("a", None), ("a", "b"), ("b", "a")], "x string, y string")
    distinct = matches.exact_dedup(raw)
    assert sorted(map(repr, map(tuple, distinct.collect()))) == sorted(map(repr, [("a", None), ("a", "b"), ("b", "a")]))
    assert "Union" in distinct._jdf.queryExecution().optimizedPlan().toString()
