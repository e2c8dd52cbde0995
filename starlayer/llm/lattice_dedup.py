"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors to eight random dimensions and decodes
them to the nearest point of the E8 lattice, the densest packing there is, so
close vectors often share a cell. A vector stands in its own cell of each table
and visits the neighbouring cells nearest to it; all vectors that meet are
compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.buckets import compare_in_buckets
from starlayer.llm.components import components, local_roots
from starlayer.session import materialize

#: With these, a pair of cosine 0.9 is missed in under 1 of 100 cases, one of 0.95 in under 1 of 10,000.
TABLES = 6
VISITS = 8
#: Length of a projected unit vector, in units of the lattice; more makes smaller cells.
SCALE = 2.0
SEED = 7


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(pairs, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[[i, j]] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.concatenate([pairs, halves])


NEIGHBOURS = _neighbours()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    worst = np.abs(off).argmax(1)
    rows = np.flatnonzero(point.sum(1) % 2)
    point[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: of the even whole-number points or those moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """Bucket numbers by vector and table: its own cell first, then the cells it visits."""
    n, size = unit.shape
    rng = np.random.default_rng([SEED, size])
    directions = rng.normal(size=(size, TABLES, 8)) * (SCALE / np.sqrt(8))
    mixing = rng.integers(1, 1 << 62, size=(TABLES, 9)) * 2 + 1
    projected = np.zeros((n, TABLES, 8))
    for k in range(size):  # in fixed order: a vector's cells never depend on its batch
        projected += unit[:, k, None, None] * directions[k]
    found = np.empty((n, TABLES, VISITS + 1), np.int64)
    for t in range(TABLES):
        own = nearest_lattice_point(projected[:, t])
        rest = projected[:, t] - own
        gain = np.zeros((n, len(NEIGHBOURS)))
        for k in range(8):
            gain += rest[:, k, None] * NEIGHBOURS[:, k]
        towards = np.argsort(-gain, axis=1, kind="stable")[:, :VISITS]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[towards]], 1)
        with np.errstate(over="ignore"):
            found[:, t] = ((2 * points).astype(np.int64) * mixing[t, :8]).sum(2) + mixing[t, 8]
    return found


def _unit(vectors: pa.Array, kind: str) -> np.ndarray:
    """Unit vectors in double precision from stored bytes of equal length."""
    x = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _entries(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each cell that a vector stands in or visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = rows["vector"].flatten().to_numpy().astype(kind)
                stored = pa.array([v.tobytes() for v in values.reshape(-1, size)])
                for start in range(0, rows.num_rows, 1000):
                    part = stored.slice(start, 1000)
                    bucket = cells(_unit(part, kind))
                    of = np.repeat(np.arange(len(part)), TABLES * (VISITS + 1))
                    at = pa.array(of)
                    yield pa.record_batch(
                        {
                            "bucket": pa.array(bucket.ravel()),
                            "home": pa.array(np.tile(np.arange(VISITS + 1) == 0, len(part) * TABLES)),
                            "id": rows["id"].slice(start, 1000).take(at),
                            "copies": rows["copies"].slice(start, 1000).take(at),
                            "stored": part.take(at),
                        }
                    )

    return run


def _link(min_cosine: float, kind: str) -> Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]:
    """Links found by this bucket first: how many by vector, and a tree that joins what they join."""

    def compare(rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        unit = _unit(rows["stored"].take(pa.array(used)), kind)
        a, b = at[: len(a)], at[len(a) :]
        cosine = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + 50_000]], unit[b[i : i + 50_000]]) for i in range(0, len(a), 50_000)])
        close = (cosine >= min_cosine) & (ids[used[a]] != ids[used[b]])
        a, b = a[close], b[close]
        if not len(a):
            return
        near, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        place, a, b = cells(unit[near]), at[: len(a)], at[len(a) :]
        ids, copies = ids[used[near]], copies[used[near]]
        here = rows["bucket"].to_numpy()[used[near]]
        first = np.ones(len(a), bool)
        open_ = np.ones(len(a), bool)
        for t in range(TABLES):
            met = np.zeros(len(a), bool)
            back = np.zeros(len(a), bool)
            for v in range(VISITS + 1):
                met |= place[a, t, v] == place[b, t, 0]
                back |= place[b, t, v] == place[a, t, 0]
            # The pair belongs to the first table in which it meets, there to the visitor, or to the smaller id if both visit.
            mine = met & (~back | (ids[a] < ids[b])) & (place[b, t, 0] == here[b])
            first &= ~open_ | ~(met | back) | mine
            open_ &= ~(met | back)
        a, b = a[first], b[first]
        if not len(a):
            return
        links = np.bincount(a, weights=copies[b], minlength=len(near)) + np.bincount(b, weights=copies[a], minlength=len(near))
        some = links > 0
        node, root = local_roots(ids[a], ids[b])
        yield pa.record_batch(
            {
                "node": pa.array(np.r_[ids[some], node]),
                "parent": pa.array(np.r_[ids[some], root]),
                "links": pa.array(np.r_[links[some], np.zeros(len(node))].astype(np.int64)),
            }
        )

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine is at least ``min_cosine``,
    ``component_id`` is the smallest vec_id reachable over such links, and
    ``kept`` marks the row that bears it. Null, empty and zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of
    different lengths. Equal vectors are compared with others once and count as
    linked with each other. Rows that repeat a vec_id count as rows; without a
    vec_id, a vector links with nothing. Other columns are not read.
    """
    kind = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    element = "float" if kind == "f4" else "double"
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element}>").alias("vector"))
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = plain.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))
    groups = materialize(
        rows.filter("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    entries = groups.mapInArrow(_entries(kind), "bucket long, home boolean, id long, copies long, stored binary")
    found = materialize(compare_in_buckets(entries, _link(min_cosine, kind), "node long, parent long, links long"), "vector_links")
    links = found.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.filter("node <> parent").select("node", "parent")).withColumnRenamed("node", "id")
    known = materialize(
        groups.join(links, "id", "left").join(joined, "id", "left").select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector_groups",
    )
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
