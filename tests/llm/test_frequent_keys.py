"""Looking values up by key when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlayer.llm.frequent_keys import frequent_keys, look_up


def test_every_row_gets_its_value(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 2 > 0, F.col("id")).alias("k"))
    values = spark.range(0, 3000, 5).union(spark.range(7, 8)).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    expected = {(i, k, 2 * k if k is not None and (k % 5 == 0 or k == 7) else None) for i, k in rows.collect()}
    for frequent in (frequent_keys(rows, "k"), spark.createDataFrame([(7,), (8,), (9,)], "k long"), spark.createDataFrame([], "k long")):
        got = look_up(rows, values, "k", frequent)
        assert got.columns == ["id", "k", "twice"]
        found = [tuple(r) for r in got.collect()]
        assert len(found) == 3000 and set(found) == expected


def test_the_most_frequent_keys_are_found_among_many(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"))
    found = [r.k for r in frequent_keys(rows, "k").collect()]
    assert -1 in found and len(found) <= 1000
    assert frequent_keys(rows.filter("k is null"), "k").count() == 0


def test_a_frequent_key_spreads_over_all_tasks(spark):
    rows = spark.range(20_000).select("id", F.lit(7).cast("long").alias("k"))
    values = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v")).hint("shuffle_merge")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the plan's own partitions
    try:
        sizes = look_up(rows, values, "k", frequent_keys(rows, "k")).groupBy(F.spark_partition_id(), "v").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.v for r in sizes} == {"x"} and sum(r["count"] for r in sizes) == 20_000
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 4_000
