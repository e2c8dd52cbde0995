"""Compare entries that share a bucket, however many share it.

An index row (home) stands in one bucket; a search row may visit several.
Buckets with many homes are cut into blocks, and whatever visits such a bucket
visits every block, so no task holds a whole large bucket and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

#: Homes in a block. A task holds one block and one batch of visitors.
HOMES_PER_BLOCK = 4096
#: Pairs that are compared at once.
PAIRS_AT_ONCE = 1_000_000

Compare = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def _pairs(home: np.ndarray, group: np.ndarray, old: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (visitor, home) in the same group; the first ``old`` rows have met each other before."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    homes = np.add.reduceat(home.astype(np.int64), starts)
    sizes = np.diff(np.r_[starts, len(group)])
    partners, first = np.repeat(homes, sizes), np.repeat(starts, sizes)
    visitors = np.flatnonzero(partners)
    total = np.cumsum(partners[visitors])
    for part in np.split(visitors, np.searchsorted(total, np.arange(PAIRS_AT_ONCE, total[-1] if len(total) else 0, PAIRS_AT_ONCE))):
        n = partners[part]
        left = np.repeat(part, n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[part], n)
        other = (left != right) & (np.maximum(left, right) >= old)
        if other.any():
            yield left[other], right[other]


def _stream(compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk rows sorted by bucket, block and homes first, keeping only the homes of the open group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            old = kept.num_rows if kept else 0
            if old:
                batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            bucket, block = batch["bucket"].to_numpy(), batch["block"].to_numpy()
            home = batch["home"].to_numpy(zero_copy_only=False)
            group = np.cumsum(np.r_[0, (bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])])
            for left, right in _pairs(home, group, old):
                yield from compare(batch, left, right)
            kept = batch.filter(pa.array(home & (group == group[-1])))

    return run


def compare_in_buckets(entries: DataFrame, compare: Compare, schema: str) -> DataFrame:
    """Call ``compare(rows, visitors, homes)`` with the row numbers of pairs that share a bucket.

    ``entries`` has the columns bucket (long), home (boolean) and any payload;
    all rows, homes too, visit their bucket. Two homes may be paired both ways.
    """
    limit = HOMES_PER_BLOCK
    large = materialize(
        entries.filter("home").groupBy("bucket").agg(F.ceil(F.count("*") / limit).alias("blocks")).filter("blocks > 1"), "buckets"
    )
    payload = [c for c in entries.columns if c not in ("bucket", "home")]
    placed = (
        entries.join(large, "bucket", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.when(F.col("home"), F.pmod(F.xxhash64(*payload), "blocks")))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("bucket", "block", F.coalesce(F.col("own") == F.col("block"), F.lit(False)).alias("home"), *payload)
    )
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        placed.repartition(partitions, "bucket", "block")
        .sortWithinPartitions("bucket", "block", F.desc("home"))
        .mapInArrow(_stream(compare), schema)
    )
