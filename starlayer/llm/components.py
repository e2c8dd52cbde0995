"""Connected components of links between 64-bit ids, at any size.

Links never gather at the driver. Tasks first shrink their share of the links
to trees; the trees then merge in rounds of hooking and pointer jumping, each
written to the shared folder, so a lost executor costs one round at most; only
the last rounds are kept there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.frequent_keys import frequent_keys, look_up
from starlayer.session import Rounds

LINK_SCHEMA = "node long, parent long"
#: Links that a task holds while it shrinks them to trees.
LINKS_IN_MEMORY = 4_000_000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that links a-b touch, and for each the smallest id it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            return ids, ids[root]
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def tree_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links (node, parent) from each id to its root; as many as nodes, not pairs."""
    ids, root = local_roots(a, b)
    child = ids != root
    return pa.record_batch({"node": pa.array(ids[child]), "parent": pa.array(root[child])})


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += batch.num_rows
        if size > LINKS_IN_MEMORY:
            trees = tree_links(*map(np.concatenate, zip(*held)))
            if trees.num_rows > LINKS_IN_MEMORY // 2:
                yield trees
                held, size = [], 0
            else:
                held = [(trees.column(0).to_numpy(), trees.column(1).to_numpy())]
                size = trees.num_rows
    if held:
        yield tree_links(*map(np.concatenate, zip(*held)))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in links: component is the smallest id it reaches.

    ``links`` has two columns of non-null 64-bit ids, in any order and with any
    repeats. Ids without a link don't appear in the result.
    """
    a, b = links.columns
    rounds = Rounds(links.sparkSession, "components")
    edges = rounds.write(links.select(F.col(a).alias("node"), F.col(b).alias("parent")).mapInArrow(_shrink, LINK_SCHEMA).distinct())
    while True:
        lowest = rounds.write(edges.groupBy("node").agg(F.min("parent").alias("low")))
        hooked = edges.join(lowest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.col("low").alias("parent"), F.lit(False).alias("moved")),
                    F.struct(F.col("parent").alias("node"), F.col("low").alias("parent"), (F.col("parent") != F.col("low")).alias("moved")),
                )
            ).alias("e")
        ).select("e.*").filter("node <> parent")
        above = lowest.select(F.col("node").alias("parent"), F.col("low").alias("higher"))
        # Most nodes of a large component soon share one parent.
        shared = frequent_keys(lowest.select(F.col("low").alias("parent")), "parent")
        jumped = look_up(hooked.groupBy("node", "parent").agg(F.max("moved").alias("moved")), above, "parent", shared).select(
            "node", F.coalesce("higher", "parent").alias("parent"), (F.col("moved") | F.col("higher").isNotNull()).alias("moved")
        )
        edges = rounds.write(jumped)
        if edges.filter("moved").isEmpty():
            break
        edges = edges.select("node", "parent")
    roots = lowest.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return lowest.select("node", F.col("low").alias("component")).unionByName(roots)
