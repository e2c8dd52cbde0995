"""Rows for the text operators: made up for these tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, rate double, `place` long"
SYLLABLES = "ka lo mi ren tu sha vé no zil pro".split()


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from texts or (doc_id, text) pairs, with columns whose names operators might use themselves."""

    def build(texts, source=lambda i: f"s{i % 3}"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, source(k), None, "x", 1.0, k) for k, (i, t) in enumerate(pairs)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    long = words(rng, 30_000)
    return [
        None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\r\nbreaks\v\f", "▁marked▁ text", "<|endoftext|> <s> </s>", "É é    𝔘𝔫𝔦",
        "nul\x00 inside", "x" * 20_000, " " * 5_000, long, long, words(rng, 40), "same text", "same text", "﻿bom", "line one\n line one \nLINE ONE",
    ]
