"""Joins that look a value up by key, though one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are looked up in a broadcast table, which has a row for each.
FREQUENT_KEYS = 1000
#: Keys whose rows a task counts at once; enough to notice each that holds a thousandth of all rows.
COUNTED_KEYS = 4096


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The most frequent values of a column, at most ``FREQUENT_KEYS``, counted without a shuffle of the rows."""
    top = rows.filter(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(FREQUENT_KEYS), F.lit(COUNTED_KEYS)).alias("top")
    )
    return top.select(F.explode("top.item").alias(key))


def look_up(rows: DataFrame, values: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per key; NULL where it has none.

    Rows with a ``frequent`` key get their values from a broadcast table. They
    then pass the shuffle under keys made from the whole row, so that they
    spread over all tasks. Which keys are frequent never changes the result.
    """
    columns = [c for c in values.columns if c != key]
    known = frequent.join(F.broadcast(values.join(F.broadcast(frequent), key)), key, "left").select(key, F.struct(*columns).alias("known"))
    sought = rows.join(F.broadcast(known), key, "left").withColumn(
        "sought", F.when(F.col("known").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    )
    found = values.select(F.col(key).alias("sought"), F.struct(*columns).alias("found"))
    answer = [F.when(F.col("known").isNotNull(), F.col(f"known.{c}")).otherwise(F.col(f"found.{c}")).alias(c) for c in columns]
    return sought.join(found, "sought", "left").select(*rows.columns, *answer)
