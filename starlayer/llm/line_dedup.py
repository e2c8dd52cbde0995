"""Drop lines that many documents repeat, with levelled runs of line hashes.

Documents arrive in batches, the newest first. A batch's line hashes are
anti-joined with the runs written so far: hashes that no run holds are new, and
the batch's newest document that holds one keeps the line. The batch then adds
a sorted run of its own. When a level has a number of runs, they are merged into
one run of the next level, so that a batch never meets more than a few runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

LINE_SPACE = b" \t\n\v\f\r"
RUNS_PER_LEVEL = 3
BATCHES = 4


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line, made of the line without outer space and with small a-z; None if it is short."""
    keys: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(LINE_SPACE).lower()
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _holders(min_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct line hashes of each document."""
    for batch in batches:
        docs, keys = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = {k for k in line_keys(text.as_py(), min_chars) if k}
            docs += [doc] * len(own)
            keys += own
        yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "line": pa.array(keys, pa.binary())})


class LineRuns:
    """Sorted runs (line, holders, keeper) by level: a line's documents so far, and who keeps it.

    Only the run that first held a line names its keeper.
    """

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, holders: DataFrame) -> None:
        """Add a batch of distinct (doc_id, line) whose documents are older than all before."""
        own = materialize(holders.groupBy("line").agg(F.count("*").alias("holders"), F.max("doc_id").alias("newest")), "batch_lines")
        if runs := [run for level in self.levels for run in level]:
            known = reduce(DataFrame.unionAll, (run.filter("keeper is not null").select("line") for run in runs))
            new = own.join(known, "line", "left_anti").select("line", "holders", F.col("newest").alias("keeper"))
            old = own.join(known, "line", "left_semi").select("line", "holders", F.lit(None).cast("long").alias("keeper"))
            own = new.unionAll(old)
        else:
            own = own.withColumnRenamed("newest", "keeper")
        self._put(0, own)

    def _put(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(materialize(run.repartitionByRange("line").sortWithinPartitions("line"), f"line_run_{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(level + 1, merged)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("line").agg(F.sum("holders").alias("holders"), F.max("keeper").alias("keeper"))

    def repeated(self, min_holders: int) -> DataFrame:
        """(line, keeper) of the lines that at least ``min_holders`` documents hold."""
        return self._merged([run for level in self.levels for run in level]).filter(F.col("holders") >= min_holders).select("line", "keeper")


def _without(min_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, drops in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            parts = (text or "").split("\n")
            n = len(parts)
            if drops:
                gone = set(drops)
                parts = [p for p, k in zip(parts, line_keys(text, min_chars)) if k not in gone]
            texts.append("\n".join(parts))
            lines.append(n)
            dropped.append(n - len(parts))
        yield pa.record_batch(
            {"doc_id": batch.column(0), "text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_holders: int = 3) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) per row of ``docs``, without lines that many documents repeat.

    Lines are equal if they are so without outer white space and with small
    a-z. Lines of at least ``min_chars`` characters that at least ``min_holders``
    documents hold stay in the document with the largest doc_id only. A null
    text is one empty line. Rows that share a doc_id count as one document and
    lose the same lines; rows without a doc_id are neither counted nor changed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    holders = materialize(
        texts.filter("doc_id is not null").mapInArrow(partial(_holders, min_chars), "doc_id long, line binary"), "line_holders"
    )
    borders = holders.approxQuantile("doc_id", list(np.arange(1, BATCHES) / BATCHES), 0.01)
    number = reduce(lambda a, b: a + b, (F.when(F.col("doc_id") <= b, 1).otherwise(0) for b in borders), F.lit(0))
    runs = LineRuns()
    for k in range(BATCHES):
        runs.add(holders.filter(number == k).distinct())
    repeated = materialize(runs.repeated(min_holders), "repeated_lines")
    drops = (
        holders.join(repeated, "line").filter("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("line").alias("drops"))
        .withColumnRenamed("doc_id", "of")
    )
    joined = texts.join(drops.hint("shuffle_hash"), F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "drops")
    return joined.mapInArrow(partial(_without, min_chars), "doc_id long, text string, n_lines long, n_dropped long")
