"""Prepare a training corpus: screen, deduplicate, mix and pack the table ``documents``.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.llm import exact_dedup, mixing, packing, simhash_dedup, toxicity
from starlayer.session import Rounds, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity, learned from the table ``labels``, is 0.7 or more."""
    machine = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, machine, threshold=0.7)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.drop_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar fingerprints."""
    return simhash_dedup.one_per_group(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that the sources' shares are evened halfway, in random order."""
    return mixing.mix(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into windows of 1024."""
    return packing.pack(docs, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("SimHash near-dedup", drop_similar),
    ("mixing sources", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder.

    Only the last two stages' tables stay in the shared folder.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = Rounds(spark, "corpus")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = written.write(stage(spark, docs, folder))
    return docs
