"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Regex class body of the white space that separates words.
SPACE = r"\x20\x09-\x0D"
#: Rows up to which a small table of keys may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column named inside a lambda is otherwise evaluated again for every
    element once the optimizer has merged the projections.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def window_hashes(ws: Column, length: int) -> Column:
    """For each word, a 64-bit hash of the ``length`` words that begin with it.

    The last ``length - 1`` hashes cover the fewer words that are left.
    """
    return let(
        F.transform(ws, lambda w: F.xxhash64(w)),
        lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, length)))),
    )


def exploded(df: DataFrame, keys: list[str], items: Column) -> DataFrame:
    """One row per struct in ``items``, its fields beside the columns ``keys``.

    The outer form keeps the optimizer from evaluating ``items`` again in a
    filter for rows that have none.
    """
    rows = df.select(*keys, F.explode_outer(items).alias("_item"))
    return rows.filter(F.col("_item").isNotNull()).select(*keys, "_item.*")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which all executors share; a temporary one on a single machine without the setting."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, items: Column | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table of keys, marked for broadcast only when it is counted to have at most ``most`` rows.

    ``items`` gives the size of a row that holds an array.
    """
    kept = saved(df)
    total = kept.count() if items is None else kept.agg(F.sum(items + 1)).first()[0] or 0
    return F.broadcast(kept) if total <= most else kept
