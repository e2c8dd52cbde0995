"""Pack documents into token windows of fixed length with little padding.

Sum-of-squares packing keeps one number per fill level: how many windows are
filled that far. Each document goes to the level that leaves the smallest sum of
squared numbers, which keeps the levels varied, so that a fitting gap is usually
at hand. Every task packs its own documents as they come, so nothing shuffles.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
#: Runs that the faster tokenizer would take quadratic time for.
LONG_RUN = pattern(r"[^\s]{2000}|\s{2000}")

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text, by whichever of two tokenizers of one vocabulary suits it."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    steady = None

    def encode(text: str) -> np.ndarray:
        nonlocal steady
        if LONG_RUN.search(text):
            if steady is None:
                from tokenizers import Tokenizer

                steady = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            return np.array(steady.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


class Windows:
    """Open windows by fill level, filled by the sum-of-squares rule.

    A piece is (doc_id, start, ids, doc_tokens); a window is a list of pieces.
    """

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple) -> list[tuple] | None:
        """Add a piece shorter than a window; returns its window if that is now full."""
        size = len(piece[2])
        levels = np.arange(self.length - size + 1)
        after = self.count[size : self.length + 1]
        change = 2 * (after - self.count[levels]) + 2
        change[-1] = 1 - 2 * self.count[levels[-1]]  # a full window leaves the levels
        change[0] = 2 * after[0] + 1  # a new window
        change[1:][self.count[levels[1:]] == 0] = np.iinfo(np.int64).max
        level = int(len(change) - 1 - change[::-1].argmin())
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        if level + size == self.length:
            return window
        self.open.setdefault(level + size, []).append(window)
        self.count[level + size] += 1
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The open windows' pieces, cut so that all windows but the last are full."""
        window: list[tuple] = []
        room = self.length
        for level in sorted(self.open, reverse=True):
            for doc, start, ids, total in (piece for w in self.open[level] for piece in w):
                while len(ids):
                    window.append((doc, start, ids[:room], total))
                    start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                    if not room:
                        yield window
                        window, room = [], self.length
        if window:
            yield window


def _pack(folder: str, length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, windows = _encoder(folder), Windows(length)
    sequence = TaskContext.get().partitionId() << 40

    def rows(filled: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal sequence
        out: list[tuple] = []
        for window in filled:
            offset = 0
            for doc, start, ids, total in window:
                out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for batch in batches:
        filled = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(encode(text.as_py() or ""), np.uint32(END_ID))
            whole = len(ids) // length * length
            filled += [[(doc, at, ids[at : at + length], len(ids))] for at in range(0, whole, length)]
            if whole < len(ids) and (full := windows.place((doc, whole, ids[whole:].copy(), len(ids)))):
                filled.append(full)
            if len(filled) >= 5000:
                yield rows(filled)
                filled = []
        if filled:
            yield rows(filled)
    if left := list(windows.close()):
        yield rows(left)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 1024) -> DataFrame:
    """Pieces of documents laid into windows of ``length`` tokens.

    A document is its text's ids and an end id (0); windows that it fills alone
    are cut off, and the rest is placed whole if possible. One row per piece:
    doc_id, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset (its window and
    its place there). Each task leaves one window partly filled at most.

    ``tokenizer_dir`` holds byte_bpe_50k.json and byte_bpe_50k.tiktoken, two
    forms of one vocabulary; the default is TOKENIZER_DIR. A null text counts as
    empty and gives its end id alone. Rows that repeat a doc_id are packed each
    for itself, a null doc_id is passed on. Other columns are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(partial(_pack, folder, length), PIECES_SCHEMA)
