"""Byte-pair encoding by backtracking, and decoding by an offset table.

Merging pairs one by one takes longer than linear time on long words. But if
every two neighbours of a sequence of tokens are compatible, that is, if no
merge would have joined parts of both, the sequence is what merging gives. So
the encoder takes the longest token at each place, found for all places in one
Aho-Corasick pass, falls back to shorter ones that are compatible with the
token before, and steps back where none is. No place is given up twice, which
keeps the time linear. Each task encodes a distinct word once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and pairs of tokens, that a task remembers at once.
REMEMBERED = 1_000_000
#: Ids that are decoded at once.
IDS_AT_ONCE = 1_000_000

IDS_SCHEMA = "doc_id long, ids array<int>"
TEXT_SCHEMA = "doc_id long, ids array<int>, text string"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """Values of a function by argument; all are forgotten when there are too many."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Vocabulary:
    """Tokens by id, read from a file of the tokenizers library with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of, model = byte_characters(), stored["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.merged: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            i = ids[left + right]
            if parts and i <= max(last, ids[left], ids[right]):
                raise ValueError(f"{path}: token ids don't follow the order of the merges")
            self.merged[ids[left], ids[right]] = last = i
            parts[i] = (ids[left], ids[right])
        self._index(set(ids.values()), parts)
        self.compatible = Remembered(self._compatible)

    def _index(self, plain: set[int], parts: dict[int, tuple[int, int]]) -> None:
        import ahocorasick

        by_text = {self.tokens[i].decode("latin-1"): i for i in plain}
        self.byte = [by_text.get(chr(b)) for b in range(256)]
        if None in self.byte:
            raise ValueError("the vocabulary lacks tokens for some bytes")
        self.search = ahocorasick.Automaton()
        for text, i in by_text.items():
            if len(text) > 1:
                self.search.add_word(text, i)
        self.search.make_automaton()
        self.length = [len(t) for t in self.tokens]
        #: The longest token that a token begins with, apart from itself.
        self.shorter: list[int | None] = [None] * len(self.tokens)
        #: What stood at a token's first and last byte while it was merged, from a byte up to itself.
        self.starts: list[tuple[int, ...]] = [()] * len(self.tokens)
        self.ends: list[tuple[int, ...]] = [()] * len(self.tokens)
        for text, i in sorted(by_text.items(), key=lambda item: item[1]):
            self.shorter[i] = next((by_text[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in by_text), None)
            left, right = parts.get(i, (None, None))
            self.starts[i] = (*self.starts[left], i) if i in parts else (i,)
            self.ends[i] = (*self.ends[right], i) if i in parts else (i,)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves a border between two tokens.

        Merges go by ascending id. A merge across the border wins if it comes
        before the next merge on either side; of equal merges the left one is first.
        """
        left, right = self.ends[pair[0]], self.starts[pair[1]]
        never = len(self.tokens)
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else never
            next_right = right[j + 1] if j + 1 < len(right) else never
            across = self.merged.get((left[i], right[j]), never)
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a word that the split pattern gives."""
        text = word.decode("latin-1")
        longest = list(map(self.byte.__getitem__, word))
        length, shorter, compatible = self.length, self.shorter, self.compatible
        for end, token in self.search.iter(text):
            longest[end + 1 - length[token]] = token  # later matches from the same place are longer
        given_up = bytearray(len(text) + 1)
        found: list[int] = []
        at = 0
        token: int | None = longest[0] if text else None
        while at < len(text):
            while token is not None and (given_up[at + length[token]] or (found and not compatible[found[-1], token])):
                token = shorter[token]
            if token is None:
                given_up[at] = 1
                last = found.pop()
                at -= length[last]
                token = shorter[last]
            else:
                found.append(token)
                at += length[token]
                token = longest[at] if at < len(text) else None
        return found


class Encoder:
    """Token ids of whole texts, as the bytes of 32-bit numbers.

    A space between visible characters always begins a word, so a text is cut
    at these first, and a distinct piece is split and encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.split = regex.compile(SPLIT).findall
        self.joined_spaces = regex.compile(r" \s|\s ").search
        self.special = {t: np.int32(i).tobytes() for t, i in vocabulary.special.items()}
        by_length = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")").split if by_length else lambda text: [text]
        self.words = Remembered(lambda word: array("i", vocabulary.encode_word(word.encode())).tobytes())
        self.after_space = Remembered(lambda piece: self._by_words(" " + piece))

    def _by_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def _plain(self, text: str) -> bytes:
        if self.joined_spaces(text):
            return self._by_words(text)
        first, *others = text.split(" ")
        return self._by_words(first) + b"".join(map(self.after_space.__getitem__, others))

    def encode(self, text: str) -> bytes:
        if not any(t in text for t in self.special):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.cut(text))


def _encode(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(Vocabulary(path))
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            found = [encoder.encode(t.as_py() or "") for t in part.column(1)]
            borders = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.record_batch({"doc_id": part.column(0), "ids": ids})


class OffsetTable:
    """All tokens' bytes in one row, and where each token begins."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.begin = np.cumsum([0, *map(len, tokens), 0])
        self.unknown = len(tokens)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' bytes one after another; ids without a token give none."""
        out = []
        for start in range(0, len(ids), IDS_AT_ONCE):
            known = np.minimum(ids[start : start + IDS_AT_ONCE].astype(np.uint32), self.unknown)
            begin = self.begin[known]
            length = self.begin[known + 1] - begin
            before = np.cumsum(length) - length
            out.append(self.bytes[np.repeat(begin - before, length) + np.arange(length.sum())].tobytes())
        return b"".join(out)


def _decode(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = OffsetTable(Vocabulary(path).tokens)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            lists = part.column(1)
            texts = [table.decode(ids.values.fill_null(-1).to_numpy()).decode("utf-8", "replace") if ids.is_valid else "" for ids in lists]
            yield pa.record_batch({"doc_id": part.column(0), "ids": lists, "text": pa.array(texts, pa.string())})


def _file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the token ids of its whole text.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; its
    special tokens inside a text get their own ids. A null text counts as empty
    and has no ids. Rows that repeat a doc_id, or lack one, are encoded each for
    itself. Other columns are not read.
    """
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(partial(_encode, _file(vocabulary_file)), IDS_SCHEMA)


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """(doc_id, ids, text) per row of ``encoded`` (doc_id, ids).

    Ids that the vocabulary lacks, and null ones, give no text; bytes that are
    no UTF-8, as when a character is cut in two, give U+FFFD. Null ids give an
    empty text.
    """
    return encoded.select(encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")).mapInArrow(
        partial(_decode, _file(vocabulary_file)), TEXT_SCHEMA
    )
