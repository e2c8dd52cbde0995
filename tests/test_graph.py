"""Graph rounds against plain Python on small made-up graphs."""

from __future__ import annotations

import random

from starlayer.operators.graph import connected_components, random_walk_scores


def _components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    vertices = [f"v{i:03d}" for i in range(120)]
    # a long path in decreasing order, a hub and scattered pairs
    edges = [(vertices[i], vertices[i - 1]) for i in range(60, 30, -1)]
    edges += [("v100", vertices[i]) for i in range(100, 110)]
    edges += [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(25)]
    vdf = spark.createDataFrame([(v,) for v in vertices], "v string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["v"]: r["component"] for r in connected_components(vdf, edf).collect()}
    assert got == _components(vertices, edges)


def _pagerank(vertices, edges, d=0.85, rounds=500):
    n = len(vertices)
    out = {v: 0.0 for v in vertices}
    for u, _, w in edges:
        out[u] += w
    r = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        dangling = sum(r[v] for v in vertices if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in vertices}
        for u, v, w in edges:
            new[v] += d * r[u] * w / out[u]
        r = new
    return r


def test_random_walk_matches_power_iteration(spark):
    rnd = random.Random(9)
    vertices = [f"c{i}" for i in range(40)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices), 1.0) for _ in range(150)]
    edges = [e for e in edges if e[0] != e[1]]
    vdf = spark.createDataFrame([(v,) for v in vertices], "v string")
    edf = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["v"]: r["score"] for r in random_walk_scores(vdf, edf).collect()}
    expect = _pagerank(vertices, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in vertices:
        assert abs(got[v] - expect[v]) <= 1e-4 * expect[v]
