"""The text operators applied to whole tables of a folder.

Each function takes (spark, folder); ``<folder>/documents.parquet`` and its
siblings ``benchmark``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` hold the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    chat,
    collocations,
    decontamination,
    embedding_duplicates,
    length_histogram,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    url_filter,
    vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(items: Column) -> Column:
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with benchmark items, and how much of them does."""
    docs = _table(spark, folder, "documents")
    found = decontamination.contamination(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity fingerprint of each document and the group of near copies it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of the sources by weight."""
    return mixing.mixed(_table(spark, folder, "documents")).drop("text_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, per kind."""
    found = personal_data.personal_spans(_table(spark, folder, "documents"))
    counts = [
        personal_data.count_of(F.col("spans"), kind).alias(f"n_{name}")
        for kind, name in enumerate(personal_data.KINDS)
    ]
    base = F.sha2(personal_data.listed(F.col("certain")).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens there are at each document length, and what every limit keeps."""
    return length_histogram.length_histogram(length_histogram.token_lengths(_table(spark, folder, "documents")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that no longer one repeats, as chat text."""
    return chat.chat_texts(_table(spark, folder, "conversations"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt without a held-out quarter of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.scored(_table(spark, folder, "documents"), labels)
    good = (F.col("score") >= quality_classifier.GOOD).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", good.alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page urls are allowed, and by which rule."""
    return url_filter.judged(_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with the family they belong to."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicate embeddings, with the number of links of each vector."""
    return embedding_duplicates.linked_vectors(_table(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, and what it loses."""
    return vector_codes.vector_codes(_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(_table(spark, folder, "documents"))
