"""Token counts of a corpus for every context limit at once.

Documents are encoded once and counted by their exact length. The histogram has
one row per length, however large the corpus, and sums over its rows answer
how many tokens, documents or truncated tokens any limit gives.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space too long for the tokenizer's pattern.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "lengths", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text, whatever it holds.

    A long run of white space is one piece to the pattern, but for its last
    character, which goes with the word behind it. It is encoded as that piece.
    """
    total, start = 0, 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; a NULL text has none.

    ``vocabulary`` is a rank file on the submitting machine, by default
    ``VOCABULARY`` in the folder that TOKENIZER_DIR names. Executors get its
    content, about a megabyte, from Spark.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for batch in texts:
            yield pd.Series([count_tokens(encoding, t) if t else 0 for t in batch], dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length in ``n_tokens``, with sums over all documents at least that long; none for an empty table.

    ``docs_from`` and ``tokens_from`` count documents of this length or more.
    ``tokens_truncated`` is the size of the whole corpus when every document is
    cut to this length. One row per length passes through one task.
    """
    rows = lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"))
    longer = W.orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, 0)
    rows = rows.select(
        "n_tokens",
        "docs",
        F.sum("docs").over(longer).alias("docs_from"),
        F.sum(F.col("docs") * F.col("n_tokens")).over(longer).alias("tokens_from"),
    )
    everything = F.max("tokens_from").over(W.partitionBy(F.lit(1)))
    return rows.withColumn(
        "tokens_truncated", everything - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit."""
    row = histogram.agg(F.sum(F.col("docs") * F.least("n_tokens", F.lit(limit)))).first()
    return row[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length that ``share`` of the documents do not exceed."""
    total = F.max("docs_from").over(W.partitionBy(F.lit(1)))
    within = (total - F.col("docs_from") + F.col("docs")) >= F.lit(share) * total
    return histogram.select("n_tokens", within.alias("within")).filter("within").agg(F.min("n_tokens")).first()[0]
