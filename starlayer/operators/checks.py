"""Data checks that replace eyeballing: previews, read-back and typing reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, order: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first n rows under a total order (a top-n, not a full sort)."""
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return df.orderBy(*cols).limit(n)


@dataclass(frozen=True)
class Contents:
    """What a table holds, in numbers: its rows, a digest that doesn't depend on their order, and NULLs by column."""

    rows: int
    digest: int
    types: dict[str, str]
    nulls: dict[str, int]


def _measures(df: DataFrame) -> list[Column]:
    """Aggregates for ``Contents``.

    Row hashes also cover which values are NULL, as the hash itself skips them.
    They are summed in three parts, so that no sum overflows below 2**41 rows.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*cols, *(c.isNull() for c in cols))
    digits = [F.sum(F.shiftright(row, shift).bitwiseAND(F.lit((1 << 22) - 1))).alias(f"digest_{shift}") for shift in (0, 22, 44)]
    return [F.count(F.lit(1)).alias("rows"), *digits, *(F.count_if(c.isNull()).alias(f"nulls_{i}") for i, c in enumerate(cols))]


def _contents(df: DataFrame, found: Mapping[str, Any]) -> Contents:
    digest = sum((found[f"digest_{shift}"] or 0) << shift for shift in (0, 22, 44))
    return Contents(found["rows"], digest, dict(df.dtypes), {c: found[f"nulls_{i}"] for i, c in enumerate(df.columns)})


def contents(df: DataFrame) -> Contents:
    """Measure a table in one pass, in which no row leaves its task."""
    return _contents(df, df.agg(*_measures(df)).first().asDict())


def watched(df: DataFrame) -> tuple[DataFrame, Callable[[], Contents]]:
    """``df``, to be written once, and a function that then tells what was written without reading it again."""
    seen = Observation()
    return df.observe(seen, *_measures(df)), lambda: _contents(df, seen.get)


def readback_check(table_name: str, expected: DataFrame, stored: DataFrame, written: Contents | None = None) -> DataFrame:
    """Compare rows a job wrote with rows read back, counting with multiplicity.

    If both sides have the same digest, nothing is missing, and no row is
    shuffled. Else both go through one aggregate, which counts every distinct
    row's copies on either side. ``written`` saves making the expected rows again
    for the digest.
    """
    schema = "table_name string, expected_rows bigint, stored_rows bigint, missing_rows bigint, surplus_rows bigint"
    held, found = written or contents(expected), contents(stored.select(*expected.columns))
    if (held.rows, held.digest) == (found.rows, found.digest):
        return expected.sparkSession.createDataFrame([(table_name, held.rows, found.rows, 0, 0)], schema)
    cols = expected.columns
    sides = expected.select("*", F.lit(1).alias("__e"), F.lit(0).alias("__s")).unionByName(
        stored.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__s"))
    )
    counted = sides.groupBy(*cols).agg(F.sum("__e").alias("__e"), F.sum("__s").alias("__s"))
    e, s = F.col("__e"), F.col("__s")
    return counted.agg(
        F.sum(e).alias("expected_rows"),
        F.sum(s).alias("stored_rows"),
        F.sum(F.greatest(e - s, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(s - e, F.lit(0))).alias("surplus_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("expected_rows", "stored_rows", "missing_rows", "surplus_rows")],
    )


def typing_report(spark: SparkSession, table_name: str, before: Contents, after: Contents) -> DataFrame:
    """Per column of the typed table: both types and both NULL counts, and values lost to typing."""
    rows = [
        (table_name, c, before.types.get(c), after.types[c], before.nulls.get(c), n, None if c not in before.nulls else n - before.nulls[c])
        for c, n in after.nulls.items()
    ]
    schema = ("table_name string, column_name string, bronze_type string, silver_type string, "
              "bronze_nulls bigint, silver_nulls bigint, lost_values bigint")
    return spark.createDataFrame(rows, schema)


def catalog_audit(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """For each expected name: whether a permanent table exists in the current
    database (temporary views do not count) and its exact row count."""
    from starlayer.sources.tables import read_catalog_table

    db = spark.catalog.currentDatabase()
    permanent = {t.name for t in spark.catalog.listTables(db) if not t.isTemporary}
    schema = "table_name string, present boolean, row_count bigint"
    parts = []
    for name in names:
        if name in permanent:
            parts.append(
                read_catalog_table(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                    F.col("row_count").cast("bigint"),
                )
            )
        else:
            parts.append(spark.createDataFrame([(name, False, None)], schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
