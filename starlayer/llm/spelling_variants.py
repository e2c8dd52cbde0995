"""Group spelling variants of words by partition-and-enumerate signatures.

A word's letters, whatever their order, are a multiset: a binary vector with a
place for each occurrence of each letter. One edit of a word (a letter put in,
left out or replaced) changes at most two places of it. The letters are dealt
to a few parts; leaving out every two parts in turn (one, if the lengths
differ) gives signatures of which two such words share at least one exactly.
One edit also leaves the first or the second half of a word whole, so each
signature holds one half too. Words that share a signature are verified, first
their multisets, then their letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.buckets import compare_in_buckets
from starlayer.session import Rounds, materialize

#: Letters are A to Z, of which only these lose their case, and U+00C0 to U+00FF: one byte each in Latin-1.
LETTER_RUNS = re.compile(rb"[a-z\xC0-\xFF]+")
#: Distinct words that a task counts before it hands them on.
WORDS_IN_MEMORY = 1_000_000
#: Parts to which letters are dealt.
PARTS = 4
#: Words of more letters are compared one pair at a time.
SHORT = 32
SEED = 12

#: Where the signatures of words that a word is compared with stand: the shorter word's with the longer word's.
PARTNERS = [*range(12), *range(20, 28), *range(12, 20)]

NEAR_SCHEMA = "word binary, near long, form struct<less: long, word: binary>"


def _counts(min_chars: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words of whole texts, in Latin-1."""
    seen: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        words = [w for w in seen if len(w) >= min_chars]
        return pa.record_batch({"word": pa.array(words, pa.binary()), "n": pa.array([seen[w] for w in words], pa.int64())})

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                seen.update(LETTER_RUNS.findall(text.as_py().encode("latin-1", "replace").lower()))
                if len(seen) > WORDS_IN_MEMORY:
                    yield rows()
                    seen.clear()
    yield rows()


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words of all texts, as Latin-1 bytes."""
    found = docs.select("text").mapInArrow(partial(_counts, min_chars), "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def letter_numbers() -> np.ndarray:
    """A random number for each letter."""
    return np.random.default_rng(SEED).integers(1, 1 << 63, 256).astype(np.uint64)


class Letters:
    """Words as letter codes in one row, with random numbers that add up to hashes of multisets and halves."""

    def __init__(self, words: pa.Array):
        self.number = letter_numbers()
        self.words = words.to_pylist()
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.codes = np.frombuffer(b"".join(self.words), np.uint8)
        self.first = np.cumsum(self.length) - self.length
        self.owner = np.repeat(np.arange(len(self.words)), self.length)
        self.place = np.arange(len(self.codes)) - self.first[self.owner]

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """For each word the sum of its letters' values."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return total[self.first + self.length] - total[self.first]

    def multisets(self) -> np.ndarray:
        return self._sums(self.number[self.codes])

    def table(self) -> np.ndarray:
        """A row of letter codes and zeros for each word of up to SHORT letters."""
        codes = np.zeros((len(self.words), SHORT + 1), np.uint8)
        short = self.length[self.owner] <= SHORT
        codes[self.owner[short], self.place[short]] = self.codes[short]
        return codes

    def signatures(self) -> np.ndarray:
        """All signatures of each word, in a fixed order: those of equal lengths, then as the shorter and as the longer word."""
        part = self.codes % PARTS
        numbers = self.number[self.codes]
        parts = [self._sums(np.where(part == p, numbers, 0)) for p in range(PARTS)]
        whole = sum(parts)
        place = self.place
        from_end = self.length[self.owner] - place
        found = []
        for role, shorter in enumerate((self.length, self.length, self.length - 1)):
            half = shorter // 2
            begins = self._sums(np.where(place < half[self.owner], _mixed(numbers + place.astype(np.uint64)), 0))
            ends = self._sums(np.where(from_end <= (shorter - half)[self.owner], _mixed(numbers - from_end.astype(np.uint64)), 0))
            sized = _mixed(shorter.astype(np.uint64) + self.number[0])
            left_out = list(combinations(range(PARTS), 1 if role else 2))
            for side, edge in enumerate((begins, ends)):
                for k, gone in enumerate(left_out):
                    kind = np.uint64(100 * (role > 0) + 10 * side + k)
                    found.append(_mixed(whole - sum(parts[p] for p in gone) + _mixed(edge) + sized + kind))
        return np.stack(found, 1).view(np.int64)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = Letters(batch["word"]).signatures()
        rows = pa.array(np.repeat(np.arange(batch.num_rows), signatures.shape[1]))
        yield pa.record_batch(
            {
                "bucket": pa.array(signatures.ravel()),
                "home": pa.array(np.ones(len(rows), bool)),
                "word": batch["word"].take(rows),
                "n": batch["n"].take(rows),
            }
        )


class SmallChanges:
    """Recognises differences of multiset hashes that one edit can make; a few others pass too."""

    BITS = 22

    def __init__(self, number: np.ndarray):
        one = np.concatenate([number, -number])
        self.possible = np.zeros(1 << self.BITS, bool)
        self.possible[self._slot(np.concatenate([one, (number[:, None] - number).ravel()]))] = True
        self.possible[self._slot(np.zeros(1, np.uint64))] = False  # the same letters in another order

    def _slot(self, change: np.ndarray) -> np.ndarray:
        return (_mixed(change) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, change: np.ndarray) -> np.ndarray:
        return self.possible[self._slot(change)]


SMALL_CHANGES = SmallChanges(letter_numbers())


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two words differ by exactly one letter put in, left out or replaced."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


def _one_edit(letters: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``one_edit`` for many pairs of word numbers."""
    near = np.zeros(len(a), bool)
    size = np.maximum(letters.length[a], letters.length[b])
    for i in np.flatnonzero(size > SHORT):
        near[i] = one_edit(letters.words[a[i]], letters.words[b[i]])
    short = np.flatnonzero(size <= SHORT)
    table = letters.table()
    for start in range(0, len(short), 100_000):
        at = short[start : start + 100_000]
        swap = letters.length[a[at]] < letters.length[b[at]]
        long, other = np.where(swap, b[at], a[at]), np.where(swap, a[at], b[at])
        longer = letters.length[long] - letters.length[other]
        x, y = table[long], table[other]
        differs = x[:, :-1] != y[:, :-1]
        after = x[:, 1:] != np.where(longer[:, None] == 0, y[:, 1:], y[:, :-1])
        rest = after & (np.arange(SHORT) >= differs.argmax(1)[:, None])
        near[at] = differs.any(1) & ~rest.any(1) & (longer <= 1)
    return near


def _compare(rows: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For words that share a signature: how many are near, and the most frequent of these.

    A pair counts in the first signature that it shares.
    """
    letters = Letters(rows["word"])
    sums = letters.multisets()
    possible = SMALL_CHANGES(sums[a] - sums[b])
    a, b = a[possible], b[possible]
    near = _one_edit(letters, a, b)
    a, b = a[near], b[near]
    if not len(a):
        return
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    signatures = Letters(rows["word"].take(pa.array(used))).signatures()
    of_a, of_b = signatures[at[: len(a)]], signatures[at[len(a) :]][:, PARTNERS]
    first = of_a[np.arange(len(a)), (of_a == of_b).argmax(1)]
    mine = first == rows["bucket"].to_numpy()[a]
    n, words = rows["n"].to_numpy(), letters.words
    order = sorted(zip(a[mine].tolist(), b[mine].tolist()), key=lambda pair: (pair[0], -n[pair[1]], words[pair[1]]))
    if order:
        a, b = np.array(order).T
        starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        form = pa.StructArray.from_arrays([pa.array(-n[b[starts]]), rows["word"].take(pa.array(b[starts]))], ["less", "word"])
        near_words = pa.array(np.diff(np.r_[starts, len(a)]))
        yield pa.record_batch({"word": rows["word"].take(pa.array(a[starts])), "near": near_words, "form": form})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where a word's form, that form's form and so on end.

    A form is at least twice as frequent as its word, so there are no rings, and
    as each round doubles the steps taken, few rounds.
    """
    rounds = Rounds(forms.sparkSession, "word_roots")
    at = rounds.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not at.filter("moved").isEmpty():
        further = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        at = rounds.write(
            at.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        )
    return at.select("word", "root")


def spelling_variants(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts of ``docs``.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with small a-z, of at
    least ``min_chars`` letters and ``min_count`` occurrences (``n``). ``n_near``
    counts the words one edit away. The most frequent of these (the first in
    code-point order, if several) is the word's ``form`` if it is at least twice
    as frequent, else there is none. ``root`` is where following forms ends, the
    word itself if it has no form. A null text has no words; rows of equal texts
    all count. Columns other than text are not read.
    """
    words = materialize(word_counts(docs, min_chars, min_count), "words")
    entries = words.mapInArrow(_entries, "bucket long, home boolean, word binary, n long")
    found = compare_in_buckets(entries, _compare, NEAR_SCHEMA)
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("form").alias("best"))
    known = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(-F.col("best.less") >= 2 * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("f"),
        ).select("word", "n", "n_near", "f.*"),
        "word_forms",
    )
    rooted = known.join(_roots(known.filter("form is not null")), "word", "left")
    return rooted.select(
        *(F.decode(c, "ISO-8859-1").alias(name) for name, c in (("word", "word"), ("form", "form"), ("root", F.coalesce("root", "word")))),
        "n",
        "n_near",
        "form_n",
    )
