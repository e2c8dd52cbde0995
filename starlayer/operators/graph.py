"""Iterative graph algorithms over edge DataFrames.

Edges are written once and stay where they are (``operators/links.py``). Each
round moves only one value per vertex to the parts that need it, and writes
the new values to the shared folder, so a lost executor costs at most a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlayer.operators.keys import dense_key
from starlayer.operators.links import Links, beside
from starlayer.session import materialize


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """(v, id): dense bigint ids in vertex order, so the smallest id is the smallest vertex."""
    return dense_key(vertices.select("v").distinct(), ["v"], "id", key_type="bigint")


def _to_ids(edges: DataFrame, ids: DataFrame, *extra: str) -> DataFrame:
    s = ids.select(F.col("v").alias("src"), F.col("id").alias("s"))
    d = ids.select(F.col("v").alias("dst"), F.col("id").alias("d"))
    return edges.join(s, "src").join(d, "dst").select("s", "d", *extra)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label each vertex with the smallest vertex reachable from it.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected. Returns (v, component). Vertices get dense ids in
    their own order, so rounds compare longs. Each round, every vertex keeps
    the smallest label among its neighbours' and its own, then jumps to the
    label of its label, so labels travel ever longer paths per round.
    """
    ids = vertex_ids(vertices)
    n = ids.count()
    if not n:
        return ids.select("v", F.col("v").alias("component"))
    ends = F.array(F.struct("s", "d"), F.struct(F.col("d").alias("s"), F.col("s").alias("d")))
    links = Links(_to_ids(edges, ids).select(F.inline(ends)), n)
    labels = links.store(ids.select(F.col("id").alias("v"), F.col("id").alias("label")))
    for _ in range(max_rounds):
        offered = links.gather(labels, F.col("label"), offer=F.min("value"))
        hop = links.write_round(beside(labels, offered, "left").select(
            "part", "v", F.least("label", "offer").alias("label"), F.col("label").alias("old")))
        # Labels that moved on are few, and only vertices with such a label have anywhere to jump.
        jump = hop.filter("label < v").select(F.col("v").alias("label"), F.col("label").alias("jumped"))
        changed = Observation()
        labels = links.write_round(hop.join(jump, "label", "left").select(
            "part", "v", F.coalesce("jumped", "label").alias("label"), "old",
        ).observe(changed, F.count_if(F.col("label") != F.col("old")).alias("n")).drop("old"))
        if not changed.get["n"]:
            break
    else:
        raise RuntimeError(f"labels still change after {max_rounds} rounds")
    names = ids.select(F.col("id").alias("v"), F.col("v").alias("name"))
    # Only the components' own names are looked up by label; they are few, so a hot label needs no shuffle.
    roots = materialize(labels.select("label").distinct().join(
        names.select(F.col("v").alias("label"), F.col("name").alias("component")), "label"), "roots")
    named = materialize(labels.join(names, "v").join(roots, "label").select(F.col("name").alias("v"), "component"), "components")
    return named


def random_walk_scores(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_rounds: int = 1000,
) -> DataFrame:
    """Stationary scores of a random walk with restarts (PageRank).

    ``vertices`` has ``v``; ``edges`` has ``src``, ``dst`` and ``weight``.
    r(v) = (1 - d) / N + d * (sum over u->v of r(u) w(u,v) / W(u) + D / N), with
    D the total score of vertices without outgoing weight. Rounds stop when no
    score moves by more than ``tolerance`` relative to its value, which bounds
    the remaining relative error by about tolerance * d / (1 - d). N, D and
    the largest change are single values per round.
    """
    ids = vertex_ids(vertices)
    n = ids.count()
    if not n:
        return ids.select("v", F.lit(0.0).alias("score"))
    pairs = _to_ids(edges, ids, "weight").groupBy("s", "d").agg(F.sum("weight").alias("weight"))
    links = Links(pairs, n)
    out = links.links.groupBy(links.source().alias("v")).agg(F.sum("weight").alias("out_weight"))
    scores = links.store(ids.select(F.col("id").alias("v")).join(out, "v", "left").select(
        "v", F.lit(1.0 / n).alias("r"), F.coalesce("out_weight", F.lit(0.0)).alias("out_weight")))
    kept = F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("r"))), F.lit(0.0)).alias("dangling")
    dangling = scores.select(kept).first()[0]
    for _ in range(max_rounds):
        flow = links.gather(scores, F.when(F.col("out_weight") > 0, F.col("r") / F.col("out_weight")),
                            inflow=F.sum(F.col("value") * F.col("weight")))
        base = (1.0 - damping) / n + damping * dangling / n
        stats = Observation()
        scores = links.write_round(beside(scores, flow, "left").select(
            "part", "v", "out_weight", F.col("r").alias("old"),
            (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("r"),
        ).observe(stats, F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("change"), kept).drop("old"))
        dangling = stats.get["dangling"]
        if stats.get["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    names = ids.select(F.col("id").alias("v"), F.col("v").alias("name"))
    named = materialize(scores.join(names, "v").select(F.col("name").alias("v"), F.col("r").alias("score")), "scores")
    return named
