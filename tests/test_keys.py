"""Dense ordered keys: exactly 1..N in value order under any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlayer.operators.keys import dense_key


def _values(n: int, seed: int = 7) -> list[str | None]:
    rnd = random.Random(seed)
    alphabet = ["a", "b", "Z", "A", "é", "É", "z", " ", "Á", "ç", "1"]
    vals = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(n)}
    return sorted(vals) + [None]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_match_global_window(spark, partitions):
    vals = _values(3000)
    df = spark.createDataFrame([(v,) for v in vals], "name string").repartition(partitions)
    keyed = {r["name"]: r["k"] for r in dense_key(df, ["name"], "k").collect()}
    expect = {
        r["name"]: r["k"]
        for r in df.select("name", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_first())).alias("k"))
        .collect()
    }
    assert keyed == expect
    assert sorted(keyed.values()) == list(range(1, len(vals) + 1))
    assert keyed[None] == 1


def test_binary_order_and_types(spark):
    df = spark.createDataFrame([("b",), ("Á",), ("Z",), ("a",), ("z",)], "v string")
    out = dense_key(df, ["v"], "k", key_type="bigint")
    assert dict(out.dtypes)["k"] == "bigint"
    assert [r["v"] for r in out.orderBy("k").collect()] == ["Z", "a", "b", "z", "Á"]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert dense_key(df, ["v"], "k").count() == 0


def test_no_single_partition_exchange(spark):
    df = spark.createDataFrame([(str(i),) for i in range(100)], "v string")
    plan = dense_key(df, ["v"], "k")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
