"""Mix sources to target weights by Poisson replication, in SQL expressions only.

A source's mean repetition rate is its target share of the output over its
share of the input. Every document draws its number of copies from a Poisson
distribution with that mean, by inverting it at a number hashed from the
document, so a rerun or a lost executor gives the same copies. The copies are
then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import materialize

#: Larger means are drawn as a sum of parts of at most this mean; a part over 80 has a chance below 1e-27.
PART_MEAN, PART_MOST = 16, 80


def _cumulative(mean: Column) -> Column:
    """An array of the chances of at most 0, 1, 2 ... for a Poisson distribution."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PART_MOST)),
        start,
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"), F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")
        ),
        lambda s: s["sums"],
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """(source, bytes, rate) per source: how often its documents repeat on average.

    The output has ``epochs`` times the input's bytes, divided by ``weights``;
    a source without a weight is left out. Without weights, a source's share is
    its size to the power 1 - ``evenness``: 0 keeps the input's shares, 1 makes
    all equal. Documents without a source are a source of their own, which
    ``weights`` can't name.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes")), "source_sizes")
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(1 - evenness))
    else:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(table, F.col("source").cast("string")).cast("double"), F.lit(0.0))
    weighed = sizes.select("source", "bytes", weight.alias("weight"))
    all_bytes, all_weight = weighed.agg(F.sum("bytes"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(float(all_weight or 1)) * F.lit(float(epochs * (all_bytes or 0))) / F.col("bytes")
    return weighed.select("source", "bytes", rate.alias("rate"))


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    evenness: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, so many that sources have their target weights.

    See ``repetition_rates`` for the weights. The columns are those of ``docs``,
    and ``copy_column`` if given: the copy's number, from 1. A row's draw depends
    on its doc_id and text alone, so rows that repeat both get the same number
    of copies each. Null texts count as one byte.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int")
    rates = materialize(
        repetition_rates(docs, weights, evenness, epochs)
        .withColumn("parts", parts)
        .select(F.col("source").alias("mixed_source"), "parts", _cumulative(F.col("rate") / F.col("parts")).alias("sums")),
        "repetition_rates",
    )
    held = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("held"))
    row = F.xxhash64(F.lit(seed), "held.doc_id", "held.text")

    def draw(part: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(row, part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("sums", lambda s: s <= chance))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + draw(part))
    drawn = held.join(rates, F.col("held.source").eqNullSafe(F.col("mixed_source"))).select("held", copies.alias("copies"))
    copied = drawn.filter("copies > 0").select("held", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = (
        copied.withColumn("place", F.xxhash64(row, "copy", F.lit("place")))
        .repartition(partitions, "place")
        .sortWithinPartitions("place")
    )
    return mixed.select("held.*", *([F.col("copy").alias(copy_column)] if copy_column else []))
