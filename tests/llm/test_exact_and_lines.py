"""Exact deduplication and dropped lines against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from starlayer.llm.exact_dedup import drop_duplicates, duplicate_report, possibly_repeated
from starlayer.llm.line_dedup import drop_repeated_lines

from .conftest import words


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_report_groups_equal_texts(make_docs, odd_texts):
    texts = odd_texts + ["a b", "a\n\tb", "a  b ", "a b"] * 5
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[normal(t)].append(i)
    expected = {
        i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    rows = duplicate_report(make_docs(texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    assert len(rows) == len(texts)


def test_one_row_of_each_text_stays_whole(make_docs):
    docs = make_docs([(4, "x"), (2, "x"), (2, "x"), (None, "x"), (None, "y"), (None, "y"), (9, None), (1, "z")])
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("1", "z"), ("2", "x"), ("9", None), ("None", "y")]
    report = duplicate_report(docs)
    assert sum(r.kept for r in report.collect()) == 4
    assert drop_duplicates(docs.filter("false")).collect() == duplicate_report(docs.filter("false")).collect() == []


def test_filter_never_misses_a_repeated_key(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id % 19000) as key").repartition(5)
    test = possibly_repeated(keys)
    found = {r.key for r in keys.filter(test("key")).collect()}
    repeated = {r.key for r in keys.groupBy("key").count().filter("count > 1").collect()}
    assert repeated <= found
    assert len(found) < 3 * len(repeated)


def test_lines_stay_in_the_newest_document(make_docs, odd_texts):
    rng = random.Random(2)
    pool = [words(rng, 5) for _ in range(30)] + ["É" * 19, "é" * 20, "É" * 20, "short", ""]
    texts = odd_texts + [
        "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) for x in rng.choices(pool, k=6))
        for _ in range(80)
    ]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\v\f\r"))

    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    rows = drop_repeated_lines(make_docs(texts)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected
    assert sum(d for _, _, d in expected.values()) > 50


def test_lines_of_unnamed_and_absent_documents(make_docs):
    line = "a line that is long enough"
    docs = make_docs([(None, line), (None, line), (1, line), (2, line), (3, line), (3, line)])
    assert sorted((str(r.doc_id), r.n_dropped) for r in drop_repeated_lines(docs).collect()) == [
        ("1", 1), ("2", 1), ("3", 0), ("3", 0), ("None", 0), ("None", 0),
    ]
    assert drop_repeated_lines(docs.filter("false")).collect() == []
