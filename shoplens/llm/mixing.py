"""Mixing sources to target weights in equal blocks of words.

Sources share a word budget by weight. The budget is cut into blocks of
``BLOCK`` words, which Sainte-Laguë apportionment gives to the sources with the
highest quotients: target / 1, / 3, / 5 and so on. The same rule shares a
source's blocks among its shards by their size. A shard takes its blocks from
the front of its documents in a seeded order, and starts again at the front when it
has given them all, so a quota ends inside at most one document of a shard. The
mix itself gives that document whole.

Blocks are small because their size is also the rounding error of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.common import SPACE, saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK = 16
SHARD_WORDS = 1_000_000
SEED = 42


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` words to each source of ``sizes`` (source, source_size).

    Weights go round the sources in code-point order, a missing source last.
    No target exceeds ``most`` times the source's size; what that leaves over is
    shared by weight among the others. One row per source passes through one
    task, which sorts them.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))

    # Sources reach their cap in the order of cap / weight. The first one that the
    # rest of the budget does not fill sets the level for itself and all after it.
    cap = F.col("source_size") * most
    order = W.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = weighted.withColumn("place", F.row_number().over(order)).withColumn(
        "level", left / F.sum("weight").over(after)
    )
    open_level = F.when(F.col("level") * F.col("weight") <= cap, F.struct("place", "level"))
    level = F.min(open_level).over(everything)["level"]
    filled = F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), cap.cast("double")))
    return levels.select("source", "source_size", filled.alias("target"))


def apportioned(parties: DataFrame, group: list[str], key: list[str], weight: Column, seats: Column) -> DataFrame:
    """Adds ``quota``: the seats of each party under Sainte-Laguë's method.

    ``seats`` holds the seats of the whole group on every row. A divisor that
    is sure to give no seat too many gives the first ones at once. As many seats as
    there are parties, at most, remain for the highest quotients.
    """
    own = W.partitionBy(*group)
    rows = parties.withColumn("_weight", weight.cast("double")).withColumn("_seats", seats)
    rows = rows.withColumn("_parties", F.count("*").over(own)).withColumn(
        "_share", F.coalesce(F.col("_weight") / F.nullif(F.sum("_weight").over(own), F.lit(0.0)), F.lit(0.0))
    )
    sure = F.floor(F.col("_share") * (F.col("_seats") - F.col("_parties") / 2) + 0.5)
    rows = rows.withColumn("_sure", F.greatest(sure, F.lit(0)))
    rows = rows.withColumn("_left", F.col("_seats") - F.sum("_sure").over(own))
    most = F.ceil(F.col("_share") * (F.col("_seats") + F.col("_parties") / 2) + 0.5) - F.col("_sure")
    nexts = rows.select(
        *group,
        *key,
        "_left",
        F.explode(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.greatest(most, F.lit(0))),
                lambda i: F.col("_share") / (2 * (F.col("_sure") + i) + 1),
            )
        ).alias("quotient"),
    )
    rank = F.row_number().over(own.orderBy(F.desc("quotient"), *key))
    won = nexts.filter("quotient > 0").withColumn("rank", rank).filter("rank <= _left")
    won = won.groupBy(*(F.col(c).alias(f"_{c}") for c in [*group, *key])).agg(F.count("*").alias("_won"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, *key]]
    joined = rows.join(won, same, "left")
    return joined.select(*parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota"))


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document with its ``size``, ``source_size``, its source's ``target`` and the words ``taken``.

    ``taken`` counts a repeated word each time. Defined cases: a NULL text has
    size 0 and is never taken; a NULL source is a source of its own; rows that
    repeat an id are separate documents; extra columns are ignored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACE}]+")).cast("long")
    sized = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", size.alias("size")))
    sources = saved(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))

    # The whole budget in blocks goes to the sources, then each source's to its shards.
    blocks = F.round(F.sum("target").over(W.partitionBy(F.lit(1))) / BLOCK).cast("long")
    sources = apportioned(sources.withColumn("all", F.lit(1)), ["all"], ["source"], F.col("target"), blocks)
    sources = saved(sources.drop("all").withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS)))
    own = sources.select(F.struct(*sources.columns).alias("s"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    placed = sized.join(F.broadcast(own) if own.count() <= 100_000 else own, sized["source"].eqNullSafe(F.col("s.source")))
    placed = placed.withColumn("order", order).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed + 1), "order"), F.greatest(F.col("s.shards"), F.lit(1)))
    )

    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("length"), F.first("s.quota").alias("blocks"))
    shards = apportioned(shards, ["source"], ["shard"], F.col("length"), F.col("blocks"))
    shards = shards.select(F.struct("source", "shard").alias("at"), "length", "quota")

    # Texts without words take nothing. They are dealt out one by one, since a small source may have very many.
    ahead = W.partitionBy("source", "shard", F.when(F.col("size") == 0, F.col("order"))).orderBy("order", "doc_id", "text_key").rowsBetween(W.unboundedPreceding, -1)
    begins = placed.withColumn("begin", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    given = F.least(F.col("quota") * BLOCK, F.col("length") * MOST_REPEATS)
    rounds = F.floor(given / F.nullif(F.col("length"), F.lit(0)))
    rest = given - rounds * F.col("length")
    last = F.least(F.greatest(rest - F.col("begin"), F.lit(0)), F.col("size"))
    return begins.withColumn("at", F.struct("source", "shard")).join(shards, "at").select(
        "doc_id",
        "text_key",
        "size",
        F.col("s.source_size").alias("source_size"),
        F.col("s.target").alias("target"),
        F.coalesce(rounds * F.col("size") + last, F.lit(0)).cast("long").alias("taken"),
    )


def mixture(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: one row per document and copy, with the document's columns and ``copy`` from 1.

    Documents that the mix leaves out have no row. A document of which only a
    part is needed is given whole. Rows equal in id and text share their words evenly.
    A column ``copy`` that the documents already have is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "copy"]
    key = F.struct("doc_id", "text_key").alias("key")
    shares = mixed(docs, seed).groupBy(key).agg(
        F.max("size").alias("size"), F.floor(F.avg("taken")).cast("long").alias("taken")
    )
    keyed = docs.select(
        F.struct(*columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key")
    )
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    return keyed.join(shares.filter("taken > 0"), "key").select("doc.*", F.explode(copies).alias("copy"))
