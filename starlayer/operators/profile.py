"""Data profiles: NULL counts and row counts, each in one pass per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding each column's NULL count under that column's name.

    A single aggregate pass; an empty table gives 0 for every column.
    """
    return df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in df.columns]
    )


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for every column, from one pass."""
    wide = null_profile(df)
    if not df.columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_count bigint")
    stacked = wide.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "null_count")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count): exact row count of each table, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
