"""Logged conversations, reduced to the maximal ones and rendered as chat text.

A chat log often stores the whole conversation again after every turn. A
snapshot is recognised by its digest: the sum, over its turns, of a hash of turn
number, role and text. Summed in turn order, the digests of all prefixes of a
conversation come out of one pass, and a snapshot's digest equals the one of a
longer conversation at the same turn. An anti join drops such snapshots.

For the sums, the turns of all conversations are sorted across tasks and cut into
parts of ``PART`` turns, so no task adds up an endless conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.common import saved

PART = 1_000
#: Turns without a number come after all others.
_LAST = (1 << 63) - 1
_DIGEST = ["turns", "low", "high"]


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns of named conversations, each with a number."""
    return turns.filter("conv_id IS NOT NULL").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)).alias("turn"), "role", "text")


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in _DIGEST]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues; of equal ones the least id."""
    hashed = _numbered(turns).select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("h")).distinct()
    # Halves of the hash add up without overflow.
    steps = hashed.select(
        "conv_id",
        "turn",
        F.lit(1).cast("long").alias("turns"),
        F.col("h").bitwiseAND(0xFFFFFFFF).alias("low"),
        F.shiftright("h", 32).alias("high"),
    )
    steps = steps.groupBy("conv_id", "turn").agg(*_sums()).repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn")
    # The place in this order grows with the turn, however turns are numbered.
    steps = saved(steps.withColumn("part", F.floor(F.monotonically_increasing_id() / PART)))
    parts = steps.groupBy("conv_id", "part").agg(*_sums(), F.max("turn").alias("last"))
    wholes = parts.groupBy("conv_id").agg(*_sums(), F.max("last").alias("last"))

    earlier = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    final = F.max("last").over(W.partitionBy("conv_id"))
    offsets = parts.select(
        "conv_id", "part", final.alias("final"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in _DIGEST)
    )
    so_far = W.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(W.unboundedPreceding, 0)
    prefixes = steps.select("conv_id", "part", "turn", *(F.sum(c).over(so_far).alias(c) for c in _DIGEST))
    prefixes = prefixes.join(offsets, ["conv_id", "part"]).filter("turn < final")
    prefixes = prefixes.select(*((F.col(c) + F.col(f"{c}_before")).alias(c) for c in _DIGEST)).distinct()

    distinct = wholes.groupBy(*_DIGEST).agg(F.min("conv_id").alias("conv_id"))
    return distinct.join(prefixes, _DIGEST, "left_anti").select("conv_id")


def _rendered(turn: Column) -> Column:
    # A marker inside a text must not open or close a turn.
    role, text = (F.replace(F.coalesce(turn[c], F.lit(d)), F.lit("<|"), F.lit("< |")) for c, d in (("role", "unknown"), ("text", "")))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text, one row each: ``conv_id``, ``n_turns``, ``text``.

    Defined cases: repeated rows count once; turns with equal numbers are
    ordered by role and text; unnumbered turns come last; a missing role is
    "unknown" and a missing text empty; rows without a conversation are left
    out; extra columns are ignored; an empty table gives no rows.
    """
    kept = _numbered(turns).join(maximal_conversations(turns), "conv_id", "left_semi").distinct()
    wholes = kept.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    return wholes.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", _rendered), "").alias("text")
    )
