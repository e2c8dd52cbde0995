"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are words and the beginnings of words, which catch inflected forms. The
machine gives each term a weight and a small vector; the vectors' products
weigh pairs of terms, so that an insult beside a mention of a group counts for
more than both apart.

Every term of the training texts can enter the machine. After each fit all of
them are held against what it still gets wrong, and those that explain it, alone
or in pairs with known terms, are added, until none is left. Terms that only
repeat what others tell stay out, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

#: Distinct labelled texts that the machine is fitted on at most, chosen by their digest.
TRAINING_ROWS = 20_000
TERM_BUCKETS = 1 << 20
#: Beginnings of words that are terms of their own, in characters.
PREFIXES = (4, 5, 6)
#: Terms that are added between two fits at most; the others are looked at again after the next.
ADDED_TERMS = 256
FACTORS = 8
STEPS = 400
#: Steps of the fits between which terms are added.
EARLY_STEPS = 100
STEP_SIZE = 0.05
SHRINKAGE = 1e-3
#: A term explains misses if their sum over its texts lies so many standard deviations from 0 ...
LEAST_DEVIATION = 4
#: ... and exceeds what so many texts can add up to, as fewer can't be told from chance.
CHANCE_TEXTS = 2
#: Words whose terms a task remembers at most.
WORDS_IN_MEMORY = 300_000
SEED = 11

#: ASCII punctuation, digits and controls part words.
_SPACES = {c: " " for c in range(128) if not chr(c).isalpha()}


def distinct_words(text: str | None) -> set[str]:
    return set((text or "").lower().translate(_SPACES).split())


def hashed_terms(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    terms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return [crc32(t.encode()) % TERM_BUCKETS for t in terms]


@dataclass
class FactorizationMachine:
    """``known`` lists the hashed terms, in order; ``weights`` and ``factors`` have a row for each."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums_and_scores(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sums of the present terms' factors, and the scores; reads ``present`` once."""
        alone = self.weights - (self.factors**2).sum(1) / 2  # a term makes no pair with itself
        sums = present @ np.column_stack([alone, self.factors])
        total = self.bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(1) / 2
        return sums[:, 1:], 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Chances of label 1 for rows that mark which known terms are present."""
        return self.sums_and_scores(present)[1]


def fit(known: np.ndarray, present: np.ndarray, label: np.ndarray, steps: int = STEPS) -> FactorizationMachine:
    """Fit by Adam steps over all rows at once."""
    share = min(max(label.mean() if len(label) else 0.0, 1e-3), 1 - 1e-3)
    size = len(known)
    rng = np.random.default_rng(SEED)
    values = np.concatenate([np.zeros(size), rng.normal(0, 0.01, size * FACTORS), [np.log(share / (1 - share))]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    terms_first = np.ascontiguousarray(present.T)  # the slopes' product is twice as fast in this order

    def machine() -> FactorizationMachine:
        now = values.astype(np.float32)
        return FactorizationMachine(known, float(now[-1]), now[:size], now[size:-1].reshape(size, FACTORS))

    for step in range(1, steps + 1 if size else 1):
        now = machine()
        sums, scores = now.sums_and_scores(present)
        miss = (scores - label) / len(label)
        slopes = terms_first @ np.column_stack([miss, miss[:, None] * sums])
        by_term, by_factor = slopes[:, 0], slopes[:, 1:] - slopes[:, :1] * now.factors
        slope = np.concatenate([by_term, by_factor.ravel(), [miss.sum()]])
        slope[:-1] += SHRINKAGE * values[:-1] / size**0.5
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return machine()


def _sums_by_term(lists: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of ``values`` over the texts that hold it."""
    sums = np.zeros(TERM_BUCKETS)
    for start in range(0, len(lists), 2000):
        part = lists[start : start + 2000]
        sums += np.bincount(np.concatenate(part), np.repeat(values[start : start + 2000], [len(x) for x in part]), TERM_BUCKETS)
    return sums


def fit_all_terms(lists: list[np.ndarray], label: np.ndarray) -> FactorizationMachine:
    """Fit to texts given as lists of their distinct hashed terms; ``label`` is from 0 to 1."""
    known, present = np.zeros(0, np.int64), np.zeros((len(lists), 0), np.float32)
    machine = fit(known, present, label)
    share = label.mean() if len(label) else 0.0
    rng = np.random.default_rng(SEED)
    while 0 < share < 1:
        scores = machine.scores(present)
        mixtures = present @ rng.choice(np.array([-1, 1], np.float32), (len(known), FACTORS))
        deviation = np.zeros(TERM_BUCKETS)
        for weight in (np.ones(len(lists)), *(mixtures.T if len(known) else ())):
            spread = np.sqrt(share * (1 - share) * _sums_by_term(lists, weight**2))
            missed = np.abs(_sums_by_term(lists, (label - scores) * weight))
            beyond_chance = missed > CHANCE_TEXTS * np.abs(weight).max()
            deviation = np.maximum(deviation, np.where(beyond_chance, missed / np.maximum(spread, 1e-30), 0))
        deviation[known] = 0
        new = np.argsort(-deviation, kind="stable")[:ADDED_TERMS]
        new = np.sort(new[deviation[new] >= LEAST_DEVIATION])
        if not len(new):
            break
        place = np.full(TERM_BUCKETS, -1)
        place[new] = np.arange(len(new))
        added = np.zeros((len(lists), len(new)), np.float32)
        for row, terms in zip(added, lists):
            places = place[terms]
            row[places[places >= 0]] = 1
        known, present = np.concatenate([known, new]), np.hstack([present, added])
        machine = fit(known, present, label, EARLY_STEPS)
    return fit(known, present, label)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each training text's distinct hashed terms beside its label and digest."""
    for batch in batches:
        terms = [np.unique([t for w in distinct_words(x.as_py()) for t in hashed_terms(w)]).astype(np.int32) for x in batch.column(0)]
        yield pa.record_batch({"terms": pa.array(terms, pa.list_(pa.int32())), "label": batch.column(1), "digest": batch.column(2)})


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> FactorizationMachine:
    """Fit a machine to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    Copies of a text count as one, with the mean of their labels. At most
    ``TRAINING_ROWS`` texts are used, of those for which ``usable``, a condition
    on doc_id, holds. Rows without a doc_id or a label are left out. Without any
    label 1 all scores are near 0.
    """
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    labelled = docs.select("doc_id", digest).join(rows if usable is None else rows.filter(usable), "doc_id")
    distinct = labelled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
    chosen = F.broadcast(materialize(distinct.orderBy("digest").limit(TRAINING_ROWS), "chosen_labels"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").filter(digest == F.col("digest")).select("text", "label", "digest")
    lists = texts.mapInArrow(_term_lists, "terms array<int>, label double, digest string").dropDuplicates(["digest"])
    held = materialize(lists, "term_lists").orderBy("digest").drop("digest").toArrow()
    terms = [x.values.to_numpy() for x in held["terms"]]
    return fit_all_terms(terms, held["label"].to_numpy().astype(np.float32))


def _score(machine: FactorizationMachine, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = {int(t): i for i, t in enumerate(machine.known)}
    remembered: dict[str, list[int]] = {}
    for batch in batches:
        scores = []
        for start in range(0, batch.num_rows, 1000):
            texts = batch.column(1).slice(start, 1000)
            present = np.zeros((len(texts), len(place)), np.float32)
            for row, text in zip(present, texts):
                words = distinct_words(text.as_py())
                new = [w for w in words if w not in remembered]
                remembered.update((w, [place[t] for t in hashed_terms(w) if t in place]) for w in new)
                row[[i for w in words for i in remembered[w]]] = 1
                if len(remembered) > WORDS_IN_MEMORY:
                    remembered.clear()
            scores.append(machine.scores(present))
        yield pa.record_batch(
            {"doc_id": batch.column(0), "score": pa.array(np.concatenate([np.zeros(0), *scores]).astype(np.float64))}
        )


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the chance from 0 to 1 that its whole text is toxic.

    Null and empty texts have the score of a text without known terms. Rows that
    repeat a doc_id are scored each for itself, a null doc_id is passed on.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_score, machine), "doc_id long, score double")


def without_toxic(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score is under ``threshold``, with all their columns.

    Rows that share a doc_id go together if one is toxic; rows without a doc_id stay.
    """
    toxic = materialize(toxicity_scores(docs, machine).filter(F.col("score") >= threshold).select("doc_id").distinct(), "toxic")
    return docs.join(toxic, docs["doc_id"] == toxic["doc_id"], "left_anti")
