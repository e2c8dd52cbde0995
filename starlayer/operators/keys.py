"""Dense ordered surrogate keys that scale with the number of values.

A global ``row_number`` window moves every value into one task. Instead the
values are range-partitioned and sorted by the cluster, each row is tagged with
its partition and position, and the result is written once to the shared
folder so that the sampled range boundaries cannot move between evaluations. One count per
partition (a list bounded by the partition count, not by the data) gives each
partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

PID = "__pid"
MID = "__mid"
INT_MAX = 2**31 - 1


def _order(cols: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def tag_sorted(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows across the cluster and tag each with partition id and position.

    The result is materialized, so later reads see the same tags.
    """
    ordered = df.orderBy(*_order(order))
    tagged = ordered.select(
        "*", F.spark_partition_id().alias(PID), F.monotonically_increasing_id().alias(MID)
    )
    return materialize(tagged, "sorted")


def partition_offsets(tagged: DataFrame) -> tuple[list[int], int]:
    """Rows before each partition (indexed by partition id), and all rows."""
    counts = {r[0]: r[1] for r in tagged.groupBy(PID).count().collect()}
    n_parts = max(counts) + 1 if counts else 0
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    return offsets, running


def dense_key(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    key_type: str = "int",
) -> DataFrame:
    """Append ``key`` numbering the rows 1..N in the given order.

    The order should be total (dimension values are distinct), so the keys are
    the same on every run and under any partitioning. NULL sorts first when
    order columns are given by name. ``key_type`` 'int' fails beyond 2^31 - 1
    rows; use 'bigint' for larger dimensions.
    """
    tagged = tag_sorted(df, order)
    offsets, total = partition_offsets(tagged)
    if key_type == "int" and total > INT_MAX:
        raise OverflowError(f"{total} keys do not fit an int key; use key_type='bigint'")
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(PID) + 1)
    else:
        offset = F.lit(0).cast("bigint")
    position = F.col(MID) - F.shiftleft(F.col(PID).cast("bigint"), 33)
    keyed = tagged.withColumn(key, (offset + position + 1).cast(key_type))
    return keyed.drop(PID, MID)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, keeping one NULL."""
    return df.select(col).distinct()


def distinct_pairs(df: DataFrame, entity: str, attr: str) -> DataFrame:
    """Distinct (entity, attribute) combinations."""
    return df.select(entity, attr).distinct()


def key_lookup_join(pairs: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Attach a value's key to (entity, value) pairs; NULL values drop out."""
    return pairs.join(keys, on=[on], how="inner")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain inner equi-joins of a fact with its dimensions, in the given order.

    Unmatched fact rows drop out and several matching dimension rows multiply
    a fact row. Catalyst chooses each join's strategy; dimensions that grow
    with the data are not forced into a broadcast.
    """
    out = fact
    for dim, on in dims:
        out = out.join(dim, on=[on], how="inner")
    return out
