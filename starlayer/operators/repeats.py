"""Telling rows whose key no other row has from those whose key may repeat.

Where few keys repeat, finding repeats by a shuffle of whole rows moves almost
everything for nothing. Here only a hash of each key is shuffled. The hashes
that occur twice are marked in a table of bits, whose size is bounded, so that
it can be broadcast. Hashes may share a bit, so some rows without a repeat are
taken for possible ones, but never the reverse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

#: Bits of the table, in words of 64, so it has 2**20 rows at most.
BITS = 1 << 26


def split_repeated(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(single, others): rows whose key occurs once, and all rows whose key may occur again. NULL equals NULL.

    ``df`` is evaluated three times, so it should be a table or cheap to make.
    """
    hashed = F.xxhash64(*(F.col(f"`{c}`") for c in key))
    again = df.select(hashed.alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    word = F.shiftright(F.col("hash").bitwiseAND(F.lit(BITS - 1)), 6)
    marks = again.groupBy(word.alias("__word")).agg(F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("__marks"))
    marks = F.broadcast(materialize(marks, "repeats"))
    place = hashed.bitwiseAND(F.lit(BITS - 1))
    looked_up = df.withColumn("__place", place).join(marks, F.shiftright("__place", 6) == F.col("__word"), "left")
    marked = F.coalesce(F.bit_get("__marks", F.col("__place").bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    return looked_up.filter(~marked).select(df.columns), looked_up.filter(marked).select(df.columns)
