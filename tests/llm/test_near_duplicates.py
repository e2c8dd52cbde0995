"""Similar texts and embeddings against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starlayer.llm import buckets
from starlayer.llm.components import components
from starlayer.llm.lattice_dedup import NEIGHBOURS, near_duplicate_vectors, nearest_lattice_point
from starlayer.llm.simhash_dedup import _lookups, near_duplicates, one_per_group, segments_for

from .conftest import words


def roots(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def edited_texts(rng, n):
    texts = []
    for _ in range(n):
        base = words(rng, 120).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    return texts


def test_similar_texts_equal_all_pairs(make_docs, odd_texts):
    texts = odd_texts + edited_texts(random.Random(4), 60)
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    component = roots(len(texts), links)
    rows = near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", component[i]) for i in range(len(texts))
    }
    assert 0 < sum(c != i for i, c in enumerate(component)) < len(texts) / 1.2


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 2), (4, 3), (4, 4), (4, 5), (3, 2), (1, 2), (0, 2)])
def test_lookups_find_every_close_fingerprint(spark, max_distance, segments):
    rng = random.Random(segments)
    rows = []
    for k in range(300):
        value = rng.getrandbits(64)
        near = value ^ sum(1 << b for b in rng.sample(range(64), max_distance))
        rows += [(k, v - (1 << 64) if v >> 63 else v) for v in (value, near)]
    found = spark.createDataFrame(rows, "pair int, print long").select(
        "pair", "print", F.explode(_lookups(F.col("print"), max_distance, segments)).alias("e")
    ).select("pair", "print", "e.*")
    meet = found.groupBy("pair", "bucket").agg(F.count_if("home").alias("homes"), F.count("*").alias("n")).filter("homes > 0 and n > 1")
    assert meet.select("pair").distinct().count() == 300


def test_more_fingerprints_get_longer_segments():
    assert [segments_for(n, 4) for n in (0, 1, 10_000, 100_000, 3_000_000, 10**10)] == [5, 5, 5, 4, 3, 2]
    assert segments_for(10_000, 1) == 2


def test_one_text_of_a_group_stays(make_docs):
    docs = make_docs([(5, "one two three four"), (3, "One two three FOUR"), (None, "one two three four"), (8, "something else"), (8, None)])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "8", "8", "None"]
    assert one_per_group(docs.filter("false")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 4000), (4000, 4500), (4500, 5000), (7, 7)]
    random.Random(1).shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r.node: r.component for r in components(df).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)} | {i: 4000 for i in (4000, 4500, 5000)}


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    near = nearest_lattice_point(x)
    around = near[:, None] + NEIGHBOURS
    assert (((x - near) ** 2).sum(1)[:, None] <= ((x[:, None] - around) ** 2).sum(2) + 1e-9).all()
    assert len(NEIGHBOURS) == 240 and ((NEIGHBOURS**2).sum(1) == 2).all()


def vectors(seed=0, groups=40, size=16):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(groups):
        centre = rng.normal(size=size)
        rows += [centre + rng.normal(size=size) * 0.12 for _ in range(1 + k % 7)]
    return [np.float32(r).tolist() for r in rows]


def brute(rows, least=0.9):
    x = np.array(rows)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= least
    np.fill_diagonal(close, False)
    return close


def check(spark, rows, missed=0.0):
    close = brute(rows)
    df = spark.createDataFrame([(i, r, i) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, copies int").repartition(3)
    found = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    links = [found[i].n_links for i in range(len(rows))]
    assert all(a <= b for a, b in zip(links, close.sum(1)))
    assert sum(links) >= (1 - missed) * close.sum()
    return found, close


def test_similar_vectors_equal_all_pairs(spark):
    rows = vectors()
    rows += rows[5:9] * 3
    found, close = check(spark, rows, missed=0.02)
    component = roots(len(rows), [(int(a), int(b)) for a, b in np.argwhere(close)])
    same = sum(found[i].component_id == c for i, c in enumerate(component))
    assert same >= 0.99 * len(rows)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(buckets, "HOMES_PER_BLOCK", 5)
    rng = np.random.default_rng(9)
    centre = rng.normal(size=16)
    found, close = check(spark, [np.float32(centre + rng.normal(size=16) * 0.02).tolist() for _ in range(60)])
    assert {r.n_links for r in found.values()} == {59} and {r.component_id for r in found.values()} == {0}


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (2, [2.0, 0.0]), (11, [1e-30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in near_duplicate_vectors(df).collect())
    assert found == sorted(
        [("1", 3, "1", True), ("2", 3, "1", False), ("2", 3, "1", False), ("11", 3, "1", False), ("None", 0, "None", True)]
        + [(str(i), 0, str(i), True) for i in (3, 4, 5, 6, 7, 8, 9)]
    )
    assert near_duplicate_vectors(df.filter("false")).collect() == []
