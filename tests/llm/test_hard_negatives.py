"""Hard negatives against a full sort for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score int, id string, `rank` int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA).repartition(3)


def plain(rows, is_anchor, positives=5, negatives=5):
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for i, (label, vector) in usable.items():
        if not is_anchor(i):
            continue
        scored = [(-sum(map(int.__mul__, vector, v)), j, k == label) for j, (k, v) in usable.items() if j != i and len(v) == len(vector)]
        scored.sort()
        for p, j, _ in [s for s in scored if s[2]][:positives]:
            window = [(n, k) for n, k, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            found |= {(i, j, r, k, -p, -n) for r, (n, k) in enumerate(window, 1)}
    return found


@pytest.fixture
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    made = []
    for i in range(600):
        vector = centres[i % 6] + rng.normal(size=20) * 0.4
        made.append((i, int(rng.integers(4)) if i % 3 else 0, (vector / np.linalg.norm(vector)).round(2).tolist()))
    same = [(1_000 + i, i % 2, made[0][2]) for i in range(40)]  # equal scores
    odd = [
        (2_000, None, made[1][2]), (2_001, 1, None), (2_002, 1, []), (2_003, 1, [0.0] * 20), (2_004, 1, [float("nan")] * 20),
        (2_005, 1, [float("inf")] * 20), (2_006, 1, [None, *made[1][2][1:]]), (2_010, 1, [1.0, 2.0]), (2_011, 2, [1.0, 1.9]), (2_012, 1, [1.0, 2.1]),
        (None, 1, made[1][2]), made[5], made[10],
    ]
    return made + same + odd


def test_negatives_equal_a_full_sort(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 30)
    found = mining.hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.collect()]
    wanted = plain(rows, lambda i: i % 5 == 0)
    assert len(got) == len(wanted) > 1_000 and set(got) == wanted


def test_empty_tables(spark, rows):
    vectors = table(spark, rows)
    assert mining.hard_negatives(vectors.filter("false"), F.col("vec_id") % 5 == 0).collect() == []
    assert mining.hard_negatives(vectors, F.lit(False)).collect() == []


@pytest.mark.parametrize("shape", [(1, 2, 3), (65, 66, 67), (200, 131, 301)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-(10**8), 10**8, shape[:2]), rng.integers(-(10**8), 10**8, shape[1:])
    assert (mining.strassen(a, b) == a @ b).all()
