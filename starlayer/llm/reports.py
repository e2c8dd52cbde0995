"""Jobs that apply the operators to the tables ``documents`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import (
    bpe,
    exact_dedup,
    lattice_dedup,
    license_scan,
    line_dedup,
    mixing,
    packing,
    pseudonyms,
    simhash_dedup,
    token_counts,
    toxicity,
)

#: Tokens that fit the longest context in use.
CONTEXT_TOKENS = 4096
#: The key that a deployment replaces by its own secret.
EXAMPLE_KEY = "example key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the longest context."""
    counts = token_counts.token_counts(_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.9."""
    return lattice_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), min_cosine=0.9)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training windows of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), EXAMPLE_KEY)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of documents, repeated so that the sources' shares are evened halfway, in random order."""
    return mixing.mix(_table(spark, folder, "documents"), copy_column="copy")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.duplicate_report(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document; the score is the share of its words that are licence wording."""
    found = license_scan.license_matches(_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    covered = F.array_distinct(
        F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1)))
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > 0, F.size(covered) / F.col("n_words")).otherwise(F.lit(0.0)).alias("score"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the others are held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = toxicity.learn(docs, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.toxicity_scores(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to documents that repeat them, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), min_chars=20, min_holders=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents, by shingles of 4 words and at most 4 differing bits."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text that they decode to."""
    texts = bpe.decode(bpe.encode(_table(spark, folder, "documents")))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
