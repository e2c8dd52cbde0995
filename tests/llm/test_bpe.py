"""Encoding and decoding against the library whose vocabulary file is read."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlayer.llm import bpe


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_random_texts_get_the_library_s_ids_and_back(path, library):
    rng = random.Random(1)
    vocabulary = bpe.Vocabulary(path)
    encoder, table = bpe.Encoder(vocabulary), bpe.OffsetTable(vocabulary.tokens)
    made = [
        lambda: "".join(rng.choices("aeinorst", k=rng.randint(1, 60))),
        lambda: "".join(vocabulary.tokens[rng.randrange(50_000)].decode("utf-8", "replace") for _ in range(rng.randint(1, 12))),
        lambda: "".join(rng.choices("=-_  .\n\té漢😀aZ0\x1c\x85　\xa0'", k=rng.randint(0, 60))),
        lambda: rng.choice("a-= .A") * rng.randint(1, 300),
    ]
    for _ in range(2_000):
        for make in made:
            text = make()
            ids = np.frombuffer(encoder.encode(text), np.int32)
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
            assert table.decode(ids).decode() == text


def test_tables_of_texts(make_docs, odd_texts, library):
    texts = [*odd_texts, "one <|endoftext|><|endoftext|> two <|endoftext", "a" * 200_000]
    encoded = bpe.encode(make_docs(texts))
    assert encoded.columns == ["doc_id", "ids"]
    rows = bpe.decode(encoded).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_odd_ids(spark, library):
    cut = library.encode("漢", add_special_tokens=False).ids[:1]
    rows = [(1, None), (2, []), (3, cut), (4, [-1, 64, 10**9]), (None, [64]), (1, [64, None])]
    texts = [r.text for r in bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)).collect()]
    assert texts == ["", "", "�", "a", "a", "a"]


def test_empty_table(make_docs):
    assert bpe.decode(bpe.encode(make_docs(["a"]).filter("false"))).collect() == []
