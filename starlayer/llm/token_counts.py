"""Token counts of whole texts without making their token ids.

A piece tokenizer never joins text across a space, so a text's count is the
sum of the counts of its pre-tokens: a word with the spaces before it. Tasks
list which documents hold each pre-token and how often. These lists meet by
pre-token, where each distinct pre-token is tokenized once and its count joins
the documents' frequencies; the products go back to their batch of documents,
packed as well, and are summed by document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the model writes a space; in a text it stands for one.
SPACE_MARK = "▁"
#: Partial sums of documents that a task holds before it adds them up.
SUMS_IN_MEMORY = 4_000_000

POSTINGS_SCHEMA = "bucket int, words string, holders binary, docs binary, times binary, first_doc long, batch long"
SUMS_SCHEMA = "batch long, docs binary, tokens binary, first_doc long"


def _mark_runs(text: str) -> str:
    """Join each run of spaces to the word after it, all but its first space."""
    return re.sub("(?:^|(?<= )) ", SPACE_MARK, text.replace(SPACE_MARK, " "))


def pre_tokens(texts: pa.Array) -> pa.Array:
    """Lists of the pre-tokens of non-empty texts, without their first space."""
    odd = pc.match_substring_regex(texts, f"^ |  |{SPACE_MARK}")
    if pc.any(odd).as_py():
        marked = pa.array([_mark_runs(t.as_py()) for t in texts.filter(odd)], texts.type)
        texts = pc.replace_with_mask(texts, odd, marked)
    return pc.split_pattern(texts, " ")


def _named_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in which either all rows or none have a doc_id."""
    for batch in batches:
        named = batch.column(0).is_valid()
        yield from (part for part in (batch.filter(named), batch.filter(pc.invert(named))) if part.num_rows)


def _postings(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for each batch of documents and bucket: pre-tokens, and who holds them how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _named_apart(batches):
            ids = batch.column(0).fill_null(0).to_numpy()
            words = pre_tokens(batch.column(1).cast(pa.large_string()))
            coded = words.flatten().dictionary_encode()
            if not len(coded):
                continue
            first, n = int(ids.min()), len(ids)
            number = crc32(ids)  # only brings a batch's rows together; two batches may share it
            doc = np.repeat(np.arange(n), pc.list_value_length(words).to_numpy())
            vocabulary = coded.dictionary.to_pylist()
            bucket = np.array([crc32(w.encode()) % buckets for w in vocabulary])
            order = np.argsort(bucket, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            pair, times = np.unique(rank[coded.indices.to_numpy()] * n + doc, return_counts=True)
            word, doc = pair // n, ids[pair % n] - first
            doc = doc.astype(np.uint32 if doc.max() < 1 << 32 else np.uint64)
            found, starts = np.unique(bucket[order], return_index=True)
            ends = [*starts[1:], len(order)]
            holders = np.bincount(word, minlength=len(order)).astype(np.uint32)
            for b, lo, hi in zip(found, starts, ends):
                at = slice(*np.searchsorted(word, [lo, hi]))
                yield pa.record_batch(
                    {
                        "bucket": pa.array([b], pa.int32()),
                        "words": pa.array([" ".join(vocabulary[i] for i in order[lo:hi])]),
                        "holders": pa.array([holders[lo:hi].tobytes()]),
                        "docs": pa.array([doc[at].tobytes()]),
                        "times": pa.array([times[at].astype(np.uint32).tobytes()]),
                        "first_doc": pa.array([first if batch.column(0)[0].is_valid else None], pa.int64()),
                        "batch": pa.array([number], pa.int64()),
                    }
                )

    return run


def _sums(model_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenize each distinct pre-token once and sum its count over each document of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = {"": 1}  # a space with no word after it
        for rows in batches:
            for row in rows.to_pylist():
                words = row["words"].split(" ")
                new = [w for w in words if w not in pieces]
                pieces.update(zip(new, map(len, model.encode(new, num_threads=1))))
                each = np.repeat(np.array([pieces[w] for w in words]), np.frombuffer(row["holders"], np.uint32))
                times = np.frombuffer(row["times"], np.uint32)
                docs, at = np.unique(np.frombuffer(row["docs"], f"u{len(row['docs']) // len(times)}"), return_inverse=True)
                tokens = np.bincount(at, weights=each * times).astype(np.uint64)  # its zero bytes compress well
                yield pa.record_batch(
                    {
                        "batch": pa.array([row["batch"]]),
                        "docs": pa.array([docs.tobytes()]),
                        "tokens": pa.array([tokens.tobytes()]),
                        "first_doc": pa.array([row["first_doc"]], pa.int64()),
                    }
                )

    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the sums of each batch of documents and add them up."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = unnamed = 0

    def added() -> pa.RecordBatch:
        docs, tokens = map(np.concatenate, zip(*held))
        ids, at = np.unique(docs, return_inverse=True)
        return pa.record_batch({"doc_id": pa.array(ids), "n_tokens": pa.array(np.bincount(at, weights=tokens).astype(np.int64))})

    for rows in batches:
        for row in rows.to_pylist():
            tokens = np.frombuffer(row["tokens"], np.uint64)
            docs = np.frombuffer(row["docs"], f"u{len(row['docs']) // len(tokens)}").astype(np.int64)
            if row["first_doc"] is None:
                unnamed += int(tokens.sum())
                continue
            held.append((docs + row["first_doc"], tokens))
            size += len(docs)
            if size > SUMS_IN_MEMORY:
                yield added()
                held, size = [], 0
    if held:
        yield added()
    if unnamed:
        yield pa.record_batch({"doc_id": pa.array([None], pa.int64()), "n_tokens": pa.array([unnamed])})


def token_counts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per document, tokens as sentencepiece counts them.

    ``model_file`` is a sentencepiece BPE model, by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names; no begin or end token is counted. A
    null text counts as empty: 0 bytes, 0 tokens. Rows that share a doc_id are
    parts of one document and are summed; rows without a doc_id are summed as
    one more. Columns other than doc_id and text are not read.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = (
        texts.filter("text <> ''")
        .mapInArrow(_postings(partitions), POSTINGS_SCHEMA)
        .repartitionById(partitions, "bucket")
        .mapInArrow(_sums(model_file), SUMS_SCHEMA)
        .repartition(partitions, "batch")
        .mapInArrow(_totals, "doc_id long, n_tokens long")
        .withColumn("n_bytes", F.lit(0).cast("long"))
    )
    sizes = texts.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.octet_length("text").cast("long").alias("n_bytes"))
    parts = sizes.unionByName(tokens)
    return parts.groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
