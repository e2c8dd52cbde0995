"""Mine hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Scores are inner products of vectors in whole numbers, so they are exact
and ties are real. Anchors meet all rows in blocks: a block's tiles of anchors
and rows are multiplied by Strassen's method, seven products of half the size in
place of eight. Each block keeps short lists of the best rows per anchor, and
the lists of all blocks are merged: first the positives, then, as these bound
the scores that count, the negatives in each positive's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import materialize

#: A vector's component x counts as floor(SCALE * x).
SCALE = 256
#: Anchors in a block and rows in a slice of the table. A task holds a block's anchors and one batch of rows.
ANCHORS_PER_BLOCK = 8192
ROWS_PER_SLICE = 262_144
#: Rows and columns of a tile of scores.
TILE = 1024
#: Below this size, halving a product costs more than it saves.
SMALLEST_HALVED = 64
#: Score of pairs that don't count.
NONE = np.iinfo(np.int64).min

ROW_SCHEMA = "anchor_id long, positive_id long, positive_score long, id long, score long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact if its numbers fit 64 bits, whatever the sums on the way."""
    if min(*a.shape, b.shape[1]) <= SMALLEST_HALVED:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    diagonal = strassen(a11 + a22, b11 + b22)
    low_a, right_b = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left_b, top_a = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = diagonal + left_b - top_a + strassen(a12 - a22, b21 + b22)
    out[:i, j:] = right_b + top_a
    out[i:, :j] = low_a + left_b
    out[i:, j:] = diagonal - low_a + right_b + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Best:
    """For each of some lists the best (score, id) so far: higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.score = np.full((lists, size), NONE)
        self.id = np.zeros((lists, size), np.int64)

    def add(self, lists: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        """Merge further entries, a row of them for each given list; those scored NONE don't count."""
        score, id_ = np.hstack([self.score[lists], score]), np.hstack([self.id[lists], id_])
        order = np.lexsort((id_, ~score), axis=-1)[:, : self.score.shape[1]]
        self.score[lists], self.id[lists] = np.take_along_axis(score, order, 1), np.take_along_axis(id_, order, 1)


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["vector"].flatten().to_numpy().reshape(rows.num_rows, -1)


def _tiles(anchors: pa.RecordBatch, rows: pa.RecordBatch, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor numbers, row ids, scores) for tiles of anchors and rows with equal labels, or with different ones.

    Columns are in order of row ids, and pairs that don't count are scored NONE.
    """
    label_a, label_b = anchors["label"].to_numpy(), rows["label"].to_numpy()
    id_a, id_b = anchors["id"].to_numpy(), rows["id"].to_numpy()
    a, b = _matrix(anchors), _matrix(rows)
    for start in range(0, len(id_b), TILE):
        some = np.arange(start, min(start + TILE, len(id_b)))
        meet = np.flatnonzero(np.isin(label_a, label_b[some])) if same_label else np.arange(len(id_a))
        for first in range(0, len(meet), TILE):
            of = meet[first : first + TILE]
            score = strassen(a[of], b[some].T)
            equal = label_a[of, None] == label_b[some]
            counts = equal & (id_a[of, None] != id_b[some]) if same_label else ~equal
            yield of, id_b[some], np.where(counts, score, NONE)


def _positives(count: int, groups: Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]) -> Iterator[pa.RecordBatch]:
    for anchors, batches in groups:
        best = Best(anchors.num_rows, count)
        for rows in batches:
            for of, ids, score in _tiles(anchors, rows, True):
                top = np.argsort(~score, axis=1, kind="stable")[:, :count]
                best.add(of, np.take_along_axis(score, top, 1), ids[top])
        yield from _listed(anchors, np.arange(anchors.num_rows), None, None, best)


def _negatives(count: int, share: tuple[int, int], groups: Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels that score between a share of the positive's score and all of it."""
    for anchors, batches in groups:
        positives = anchors["positives"]
        of_anchor = np.repeat(np.arange(anchors.num_rows), positives.value_lengths().to_numpy())
        ids, high = positives.flatten().field("id"), positives.flatten().field("score").to_numpy()
        low = np.array([-(-int(s) * share[0] // share[1]) for s in high], np.int64)
        best = Best(len(high), count)
        for rows in batches:
            for of, row_ids, score in _tiles(anchors, rows, False):
                order = np.argsort(~score, axis=1, kind="stable")
                score, row_ids = np.take_along_axis(score, order, 1), row_ids[order]
                windows = np.flatnonzero((of_anchor >= of[0]) & (of_anchor <= of[-1]))
                line = of_anchor[windows] - of[0]
                begin = (score[line] > high[windows, None]).sum(1)
                at = begin[:, None] + np.arange(count)
                inside = np.minimum(at, score.shape[1] - 1)
                found = score[line[:, None], inside]
                found = np.where((at < score.shape[1]) & (found >= low[windows, None]), found, NONE)
                best.add(windows, found, row_ids[line[:, None], inside])
        yield from _listed(anchors, of_anchor, ids, high, best)


def _listed(anchors: pa.RecordBatch, of: np.ndarray, positive: pa.Array | None, bound: np.ndarray | None, best: Best) -> Iterator[pa.RecordBatch]:
    """A row for each entry of the lists."""
    line, column = np.nonzero(best.score > NONE)
    none = pa.nulls(len(line), pa.int64())
    yield pa.record_batch(
        {
            "anchor_id": anchors["id"].take(pa.array(of[line])),
            "positive_id": none if positive is None else positive.take(pa.array(line)),
            "positive_score": none if bound is None else pa.array(bound[line]),
            "id": pa.array(best.id[line, column]),
            "score": pa.array(best.score[line, column]),
        }
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Each group's anchors, then its rows in batches, from rows sorted by group with anchors first."""

    def parts() -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in ("size", "block", "slice", "anchor")]
            borders = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            for start, end in zip([0, *borders], [*borders, batch.num_rows]):
                yield tuple(k[start] for k in keys[:3]), keys[3][start], batch.slice(start, end - start)

    left = parts()
    part = next(left, None)

    def rows(group: tuple) -> Iterator[pa.RecordBatch]:
        nonlocal part
        while part and part[0] == group:
            if not part[1]:
                yield part[2]
            part = next(left, None)

    while part:
        group, held = part[0], []
        while part and part[0] == group and part[1]:
            held.append(part[2])
            part = next(left, None)
        others = rows(group)
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0], others
        for _ in others:
            pass


def _meet(anchors: DataFrame, rows: DataFrame, search: Callable, order: list[str]) -> DataFrame:
    """Let each block of anchors search all rows, slice by slice.

    Every row visits each block, and every anchor each slice; the blocks grow in
    number with the anchors, so no task holds more than one.
    """
    spark = rows.sparkSession
    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(partitions, -(-rows.count() // ROWS_PER_SLICE))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    number = F.xxhash64("id")
    asking = anchors.withColumn("block", F.pmod(number, F.lit(blocks)).cast("int")).withColumn("slice", every(slices))
    asked = rows.withColumn("slice", F.pmod(number, F.lit(slices)).cast("int")).withColumn("block", every(blocks))
    both = asking.withColumn("anchor", F.lit(True)).unionByName(asked.withColumn("anchor", F.lit(False)), allowMissingColumns=True)
    tasks = min(blocks * slices, 10 * partitions)
    task = F.pmod(F.col("block") * slices + F.col("slice"), F.lit(tasks)).cast("int")
    placed = both.repartitionById(tasks, task).sortWithinPartitions("size", "block", "slice", F.desc("anchor"), *order)
    return placed.mapInArrow(lambda batches: search(_groups(batches)), ROW_SCHEMA)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Merge the lists of all slices: the best ``count`` rows of each key, ranked."""
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), scores being exact whole numbers.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id or label. An anchor's positives are its ``positives`` best-scored
    other rows of the same label. For each, the ``negatives`` best rows of other
    labels are given that score no more than it and at least ``share`` (a
    fraction) of it; ties go to the smaller vec_id. If there are fewer, all are
    given.

    Rows with a null vec_id, label or vector take no part, nor do empty vectors
    and those with null or non-finite components or with components of 2**40 or
    more. Vectors of different lengths never meet. Of rows that share a vec_id,
    one stands for all: that with the smallest label, then the smallest vector.
    Other columns are not read.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float(1 << 40)))
    plain = (
        vectors.filter(usable)
        .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), numbers.alias("vector"), is_anchor.alias("asks"))
        .filter(finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
        .select("id", "row.label", F.transform("row.vector", lambda x: F.floor(x * SCALE)).alias("vector"), F.size("row.vector").alias("size"), "row.asks")
    )
    rows = materialize(plain, "whole_vectors")
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    near = materialize(_first(_meet(anchors, rows, partial(_positives, positives), ["label", "id"]), ["anchor_id"], positives), "positives")
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("id").alias("id"), "score")).alias("positives"))
    found = _meet(anchors.join(lists, "id"), rows, partial(_negatives, negatives, share), ["id"])
    return _first(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
