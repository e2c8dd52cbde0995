"""Surrogate keys that last: a stored registry gives keys to new members only.

``dense_key`` numbers all values anew, so one new value moves every later key.
Here a member keeps its key for good, and a load adds its unknown members from
each dimension's next free key on. Many loads can be made up for at once: their
members get the keys that loading one after another would have given them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.keys import dense_key
from starlayer.sources.tables import stored_schema, table_scan, write_parts
from starlayer.sources.versions import Versions

MEMBERS = "dimension string, value string, key int"


@dataclass(frozen=True)
class KeyRegistry:
    """The keyed members of some dimensions, stored at ``path``. One load may write at a time."""

    spark: SparkSession
    path: str

    def members(self) -> DataFrame:
        """(dimension, value, key) of all members."""
        if stored_schema(self.spark, self.path) is None:
            return self.spark.createDataFrame([], MEMBERS)
        return table_scan(self.spark, self.path)

    def keys(self, dimension: str, value: str, key: str, kind: str = "string") -> DataFrame:
        """A dimension's values and keys under the given column names, values typed as ``kind``."""
        own = self.members().filter(F.col("dimension") == dimension)
        return own.select(F.col("value").cast(kind).alias(value), F.col("key").alias(key))

    def add(self, used: DataFrame) -> None:
        """Give keys to the members of ``used`` (dimension, value, load) that have none.

        New members are numbered by the first load that uses them, then in binary
        order of their values. NULL values get no key. What is known is never
        rewritten, so adding the same members again changes nothing.
        """
        known = self.members()
        firsts = used.filter("value is not null").groupBy("dimension", "value").agg(F.min("load").alias("load"))
        new = dense_key(firsts.join(known, ["dimension", "value"], "left_anti"), ["dimension", "load", "value"], "place", "bigint")
        before = known.groupBy("dimension").agg(F.max("key").alias("taken"))
        # One row for each dimension.
        shifts = new.groupBy("dimension").agg(F.min("place").alias("first")).join(before, "dimension", "left")
        keyed = new.join(F.broadcast(shifts), "dimension").select(
            "dimension", "value", (F.col("place") - F.col("first") + 1 + F.coalesce("taken", F.lit(0))).cast("int").alias("key")
        )
        additions = len(Versions(self.spark, self.path).current())
        write_parts(keyed, self.path, F.lit(f"{additions + 1:06d}"))
