"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it lets
through; ``folder`` holds the other tables, such as the benchmark. ``run``
writes every stage as Parquet before the next one reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, near_duplicates, personal_data, quality_rules
from shoplens.llm.common import shared_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that fail the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes words from the sources by weight: one row per document and copy."""
    return mixing.mixture(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
