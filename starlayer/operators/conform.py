"""Shaping operators: rename, select, derive, type and deduplicate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DecimalType, FractionalType, NullType

from starlayer.functions.parse import lenient_int, year_to_date
from starlayer.session import materialize


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once; other columns pass through in place.

    Names are matched whatever their case; names missing from the frame are
    skipped. A mapping that would give two
    columns the same name is refused.
    """
    by_name = {old.lower(): new for old, new in mapping.items()}
    new_names = [by_name.get(c.lower(), c) for c in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ValueError(f"renaming {mapping} gives duplicate columns {new_names}")
    return df.select([F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, new_names)])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones, in a single projection."""
    return df.withColumns(dict(exprs))


def cast_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Type text columns as 32-bit integers, NULL where the text is not a number."""
    return derive_columns(df, {c: lenient_int(c) for c in cols})


def years_to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Type four-digit year texts as 1 January of that year."""
    return derive_columns(df, {c: year_to_date(c) for c in cols})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell a row from others; the hash itself skips NULLs, so which values are NULL is hashed too."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(*(F.xxhash64(F.lit(seed), *cols, *(c.isNull() for c in cols)).alias(f"h{seed}") for seed in (1, 2)))


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """``dedup_rows`` for a stored table with few repeats: only rows whose digest occurs again are compared whole.

    A first pass shuffles 16 bytes a row. The rows are then split by whether
    their digest is repeated, for which the repeated digests are broadcast if
    they are few, and those that occur once pass straight through. Equal values
    must have equal bytes, so tables with floating-point or nested columns go to
    ``dedup_rows``.
    """
    plain = (AtomicType, NullType)
    if not all(isinstance(f.dataType, plain) and not isinstance(f.dataType, FractionalType) or isinstance(f.dataType, DecimalType) for f in df.schema):
        return dedup_rows(df)
    rows = df.withColumn("__digest", row_digest(df))
    repeated = materialize(rows.groupBy("__digest").count().filter("count > 1").select("__digest"), "repeated_digests")
    once = rows.join(repeated, "__digest", "left_anti")
    several = rows.join(repeated, "__digest", "left_semi")
    return once.drop("__digest").unionAll(several.drop("__digest").dropDuplicates())


def sort_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Sort ascending by the listed columns, NULL first (a global sort by range)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
