"""Exact deduplication in two passes with a Bloom filter.

The first pass marks every text's hash in a filter that tells places marked
once from places marked twice. In the second, a text whose places are not all
marked twice can't be repeated and passes straight through; only the others
are shuffled and grouped by digest. The filter's size is bounded, so it can be
broadcast; when it fills up, more texts are grouped but the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

#: The filter has 16 places a row, at least 2**16 and at most 2**30 (128 MiB).
PLACES_PER_ROW = 16
LEAST_BITS, MOST_BITS = 16, 30
#: Bytes of the filter that are merged as one row.
SLICE = 8192
#: Any run of white space but a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " "), 256)


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two places in the filter for each 64-bit key."""
    keys = keys.view(np.uint64)
    mask = np.uint64((1 << bits) - 1)
    return np.stack([keys & mask, (keys >> np.uint64(64 - bits)) & mask]).astype(np.int64)


def _mark(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of a task's filter: places marked once or more, and twice or more."""
    once, twice = np.zeros((2, 1 << (bits - 3)), np.uint8)
    for batch in batches:
        first, second = _places(batch.column(0).to_numpy(), bits)
        places, times = np.unique(np.r_[first, second[second != first]], return_counts=True)
        byte, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
        np.bitwise_or.at(twice, byte, np.where(times > 1, bit, once[byte] & bit))
        np.bitwise_or.at(once, byte, bit)
    for k in range(0, len(once), SLICE):
        if once[k : k + SLICE].any():
            yield _slice_row(k, once[k : k + SLICE], twice[k : k + SLICE])


def _slice_row(k: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slice": pa.array([k]), "once": pa.array([once.tobytes()]), "twice": pa.array([twice.tobytes()])})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
            if row["slice"] in held:
                a, b = held[row["slice"]]
                once, twice = once | a, twice | b | (once & a)
            held[row["slice"]] = once, twice
    for k, (once, twice) in held.items():
        if twice.any():
            yield _slice_row(k, once, twice)


def possibly_repeated(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit keys: false only for those that ``keys``, a single column, holds once at most."""
    bits = min(MOST_BITS, max(LEAST_BITS, (PLACES_PER_ROW * keys.count()).bit_length()))
    schema = "slice long, once binary, twice binary"
    merged = keys.mapInArrow(partial(_mark, bits), schema).repartition("slice").mapInArrow(_merge, schema)
    marked = np.zeros(1 << (bits - 3), np.uint8)
    for row in merged.select("slice", "twice").toLocalIterator():
        marked[row["slice"] : row["slice"] + SLICE] = np.frombuffer(row["twice"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(marked)

    @F.pandas_udf("boolean")
    def test(key: pd.Series) -> pd.Series:
        places = _places(key.to_numpy(np.int64), bits)
        return pd.Series((shared.value[places >> 3] >> (places & 7) & 1).all(0))

    return test


def duplicate_report(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs``.

    Texts are equal if they are identical once each run of white space is one
    space; null counts as empty. Of equal texts the row with the smallest doc_id
    stays, named by keep_id; a row without a doc_id stays only if all lack one,
    and of rows that also repeat the doc_id one stays. Other columns are not read.
    """
    rows = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")),
        "digests",
    ).withColumn("key", F.xxhash64("digest"))
    test = possibly_repeated(rows.select("key"))
    tested = rows.withColumn("again", test("key"))
    shuffled = tested.filter("again")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = materialize(shuffled.groupBy("digest").agg(first, F.count("*").alias("group_size")), "repeated")
    grouped = shuffled.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    single = tested.filter("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return single.unionAll(grouped).withColumnRenamed("digest", "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, chosen as in ``duplicate_report``; all columns stay as they are."""
    held = F.struct(*(docs[c] for c in docs.columns)).alias("held")
    keyed = docs.select(held, docs["doc_id"].cast("long").alias("doc_id"), text_digest(docs["text"]).alias("digest"))
    digests = materialize(keyed.select("doc_id", "digest"), "digests").withColumn("key", F.xxhash64("digest"))
    test = possibly_repeated(digests.select("key"))
    groups = digests.filter(test("key")).groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
    tested = keyed.withColumn("again", test(F.xxhash64("digest")))
    shuffled = tested.filter("again")
    stay = (shuffled["digest"] == groups["digest"]) & shuffled["doc_id"].eqNullSafe(groups["keep_id"])
    grouped = shuffled.join(groups, stay, "left_semi").dropDuplicates(["digest", "doc_id"])
    return tested.filter("not again").select("held").unionAll(grouped.select("held")).select("held.*")
