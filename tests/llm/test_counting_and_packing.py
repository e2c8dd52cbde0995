"""Token counts and packed ids against the tokenizers themselves."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from starlayer.llm.packing import Windows, pack
from starlayer.llm.token_counts import token_counts

from .conftest import words


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(1)
    pieces = ["the ", " a", "  ", "\n", "ing, ", "Ünï ", "▁", "don't ", "123 ", "...", "\t", "日本 "]
    return odd_texts + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(60)] + [words(rng, 900) for _ in range(15)]


def test_counts_equal_whole_text_tokenization(make_docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(make_docs(texts)).collect()} == expected


def test_counts_of_shared_and_missing_ids(make_docs):
    rows = token_counts(make_docs([(7, "one two"), (7, "one two"), (None, "one"), (None, "one two")])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {7: (14, 4), None: (10, 3)}


def test_no_documents(make_docs):
    none = make_docs(["x"]).filter("false")
    assert token_counts(none).collect() == []
    assert pack(none).collect() == []


def test_every_id_lies_in_one_place(make_docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(make_docs(texts), length=256).collect()
    documents, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(documents[i])
        assert [x for _, ids, _ in parts for x in ids] == expected
        assert [start for start, _, _ in parts] == np.cumsum([0] + [len(ids) for _, ids, _ in parts[:-1]]).tolist()
        assert {total for _, _, total in parts} == {len(expected)}
    fills = []
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        fills.append(end)
    assert max(fills) == 256
    assert sum(f < 256 for f in fills) <= 3  # one for each task


def test_a_piece_goes_where_the_sum_of_squares_stays_least():
    rng = random.Random(3)
    windows = Windows(16)
    for k in range(400):
        size = rng.randint(1, 15)
        before = windows.count[:16].copy()
        sums = []
        for level in range(0, 17 - size):
            if level and not before[level]:
                continue
            after = before.copy()
            after[level] -= level > 0
            if level + size < 16:
                after[level + size] += 1
            sums.append((after[1:] ** 2).sum())
        windows.place((k, 0, np.zeros(size, np.uint32), size))
        assert (windows.count[1:16] ** 2).sum() == min(sums)
        assert all(len(windows.open.get(level, [])) == windows.count[level] for level in range(1, 16))
