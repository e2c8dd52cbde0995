"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint holds the majority bits of its word shingles'
hashes. Fingerprints are cut into segments, each with an index of its own. If
two fingerprints differ in at most ``max_distance`` bits, some segment differs
in no more than its small share of them, so looking up the few values around
each segment finds every such pair; the full distance is then verified. More
fingerprints get longer segments, so that an entry of an index stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.buckets import compare_in_buckets
from starlayer.llm.components import LINK_SCHEMA, components, tree_links
from starlayer.llm.frequent_keys import frequent_keys, look_up
from starlayer.session import materialize

HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority bits of the XXH64 of all shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    first = [0, *(ends[: len(words) - width] + 1).tolist()]
    last = ends[width - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        ones += np.unpackbits(hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprints(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
        yield pa.record_batch({"doc_id": batch.column(0), "print": pa.array(prints, pa.int64())})


def segments_for(fingerprints: int, max_distance: int) -> int:
    """Into how many segments to cut: with about as many values each as there are fingerprints."""
    return max(2, min(max_distance + 1, round(BITS / log2(max(fingerprints, 2)))))


def _lookups(value: Column, max_distance: int, segments: int) -> Column:
    """An array of (bucket, home): each segment's own entry, and the values around it.

    The segments' radii and their number add up to ``max_distance`` + 1, so that
    a pair within the distance can't exceed the radius in every segment. Of two
    values that differ, the one whose first differing bit is 0 visits the other.
    """
    entries = []
    for k in range(segments):
        low, high = BITS * k // segments, BITS * (k + 1) // segments
        radius = (max_distance + 1) // segments - 1 + (k < (max_distance + 1) % segments)
        if radius < 0:
            continue
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        tag = F.lit(k << 32).cast("long")
        entries.append(F.array(F.struct((segment + tag).alias("bucket"), F.lit(True).alias("home"))))
        masks = [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(high - low), r)]
        if masks:
            around = F.filter(F.array(*map(F.lit, masks)), lambda m: segment.bitwiseAND(m).bitwiseAND(-m) == 0)
            entries.append(F.transform(around, lambda m: F.struct((segment.bitwiseXOR(m) + tag).alias("bucket"), F.lit(False).alias("home"))))
    return reduce(lambda a, b: F.concat(a, b), entries)


def _close(max_distance: int) -> Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]:
    def compare(rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints = rows["print"].to_numpy()
        left, right = prints[a], prints[b]
        close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        if close.any():
            yield tree_links(left[close], right[close])

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id
    that is reachable over fingerprints of at most ``max_distance`` differing
    bits. A null text counts as empty; texts without words have the fingerprint
    0 and link like any other; texts of fewer words than a shingle are one
    shingle. Rows that repeat a doc_id stay apart; a null doc_id never names a
    component unless all its rows lack one. Other columns are not read.
    """
    prints = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_fingerprints, shingle_words), "doc_id long, print long"),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    lookups = _lookups(F.col("print"), max_distance, segments_for(distinct.count(), max_distance))
    entries = distinct.select("print", F.explode(lookups).alias("e")).select("e.*", "print")
    linked = components(compare_in_buckets(entries, _close(max_distance), LINK_SCHEMA))
    rooted = materialize(
        distinct.join(linked, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("root")),
        "rooted_fingerprints",
    )
    lowest = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprint_groups")
    named = materialize(
        look_up(rooted, lowest, "root", frequent_keys(rooted, "root")).select("print", "component_id"), "named_fingerprints"
    )
    return look_up(prints, named, "print", frequent_keys(prints, "print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without the rows whose near-duplicate group has a smaller doc_id.

    Rows that share a doc_id stay together if one of them may stay; rows without
    a doc_id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = groups.groupBy("doc_id").agg(F.bool_and(F.col("component_id") < F.col("doc_id")).alias("later")).filter("later")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
