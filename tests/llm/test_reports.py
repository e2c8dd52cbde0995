"""Every column of the jobs over a small folder of tables, against plain Python. All texts and labels are made up for this test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from starlayer.llm import reports

from .conftest import words

INSULT = "grumpfkopf"


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(9)
    prose = [words(rng, rng.randint(30, 200)) for _ in range(200)]
    toxic = [f"{words(rng, 40)} you {INSULT} {words(rng, 5)} {INSULT}" for _ in range(100)]
    near = [f"{prose[0]} {w}" for w in ("one", "two")]
    shared = "\n".join(["a line that several documents repeat", words(rng, 9)])
    licences = ["Released CC BY and all rights reserved, all rights reserved. General Public License"]
    return dict(enumerate([*odd_texts, *prose, *toxic, *near, prose[1], *[f"{words(rng, 8)}\n{shared}" for _ in range(4)], *licences, words(rng, 6_000)]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(INSULT in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = [(1, [1.0, 0.0], 0), (2, [0.95, 0.2], 1), (3, [0.0, 1.0], 0), (4, [0.0, 0.0], 0), (5, None, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def by_doc(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, folder, texts):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = by_doc(reports.document_token_counts(spark, folder))
    n = {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert {i: tuple(r) for i, r in rows.items()} == {i: (i, len((t or "").encode()), n[i], n[i] > 4096) for i, t in texts.items()}
    assert any(r.over_limit for r in rows.values())


def test_similar_embeddings(spark, folder):
    rows = sorted(map(tuple, reports.similar_embeddings(spark, folder).collect()))
    assert rows == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]


def test_packed_windows(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in reports.packed_windows(spark, folder).collect():
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    for parts, total in [*((p, len(ids[i])) for i, p in pieces.items()), *((w, None) for w in windows.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total else at <= 1024
    assert pieces.keys() == texts.keys()


def test_equal_texts(spark, folder, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    first, size = {}, Counter(plain.values())
    for i in sorted(plain):
        first.setdefault(plain[i], i)
    expected = {i: (i, first[t], size[t], first[t] == i, sha(t)) for i, t in plain.items()}
    rows = by_doc(reports.equal_texts(spark, folder))
    assert {i: (r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in rows.items()} == expected


def test_license_labels(spark, folder, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, r in by_doc(reports.license_labels(spark, folder)).items():
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or ""))
        places = [(k, label) for p, label in phrases.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        base = ",".join(sorted({label for _, label in places}))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(found), len(places), min(starts, default=None), max(starts, default=None), base)
        assert set(base.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_toxic_documents(spark, folder, texts):
    rows = by_doc(reports.toxic_documents(spark, folder))
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.held_out == (crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        assert r.predicted == int(INSULT in (texts[i] or ""))


def test_repeated_lines(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for i, r in by_doc(reports.repeated_lines(spark, folder)).items():
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_encoded_texts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_doc(reports.encoded_texts(spark, folder)).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids)))) and r.decoded_sha256 == sha(texts[i] or "")


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    base = next(t for t in texts.values() if t and t.endswith(" one")).removesuffix(" one")
    near = {i for i, t in texts.items() if t and re.sub(" (one|two)$", "", t) == base}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean, different, apart = kept
    assert clean == {i for i, t in texts.items() if INSULT not in (t or "")}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", texts[i] or "") for i in clean}
    assert len(different) == len(set(plain.values())) == len({plain[i] for i in different})
    assert apart <= different and len(apart & near) == 1

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= apart
    windows = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows[r.sequence_id] and len(r.ids) == 4 * r.length
        windows[r.sequence_id] += r.length
    assert max(windows.values()) <= 1024
