"""Near-duplicate texts by the bit distance of 64-bit similarity fingerprints.

Texts whose fingerprints differ in at most ``DISTANCE`` bits belong together.
Fingerprints are cut into so few segments that at least one segment of any
such pair differs by one bit at most. Each fingerprint is indexed once for
every bit of every segment, with that bit left out, so the segment of the pair
meets in an equality join; the join then verifies the whole distance.

Exact copies share a fingerprint and enter the index once. A large group of
near copies fills few index keys with many fingerprints. Such keys are split by
the other bits: leaving out any ``DISTANCE`` of the remaining nibbles
gives keys that hold at most a few hundred fingerprints and still bring every
pair together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import exploded, saved, sized

SHINGLE = 3
DISTANCE = 2
BITS = 64
NIBBLE = 4
#: Fingerprints per segment value beyond which its index keys are split.
SPLIT_ABOVE = 1_000
PIECE_BYTES = 1 << 20


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words in order, piece by piece, so that a huge text is never split whole."""
    space, start = re.compile(rb"[\x20\x09-\x0D]"), 0
    while start < len(text):
        cut = space.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The majority bits over the hashes of all word shingles, as a signed 64-bit number; 0 without words.

    Bytes lower-case A-Z only and split at ASCII white space.
    """
    ones, count, carried = np.zeros(BITS, dtype=np.int64), 0, []

    def add(shingles: list[bytes]) -> None:
        nonlocal count
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        count += len(shingles)

    for piece in _words(text or b""):
        ws = carried + piece
        if len(ws) >= shingle:
            add([b" ".join(s) for s in zip(*(ws[i:] for i in range(shingle)))])
        carried = ws[max(0, len(ws) - shingle + 1) :]
    if not count and carried:
        add([b" ".join(carried)])
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprinted(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` of every document."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), of(F.col("text").cast("binary")).alias("fingerprint"))


def _number(bits: int) -> int:
    """An unsigned 64-bit mask as the signed number that Spark stores."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _longs(masks: list[int]) -> Column:
    return F.array(*(F.lit(_number(m)).cast("long") for m in masks))


def links(prints: DataFrame, distance: int = DISTANCE, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Pairs ``a < b`` of distinct saved fingerprints that differ in at most ``distance`` bits."""
    n = distance // 2 + 1
    width = BITS // n
    segments = [range(i * width, BITS if i == n - 1 else (i + 1) * width) for i in range(n)]
    everything = (1 << BITS) - 1

    # A segment value held by many fingerprints makes each of its keys large.
    values = prints.select(
        "fingerprint",
        F.posexplode(
            F.transform(_longs([sum(1 << b for b in s) for s in segments]), lambda m: F.col("fingerprint").bitwiseAND(m))
        ).alias("segment", "value"),
    )
    large = values.groupBy("segment", "value").count().filter(F.col("count") > split_above).drop("count")

    keys = []
    for i, segment in enumerate(segments):
        inside = sum(1 << b for b in segment)
        others = [b for b in range(BITS) if b not in segment]
        nibbles = [sum(1 << b for b in others[k : k + NIBBLE]) for k in range(0, len(others), NIBBLE)]
        outside = everything ^ inside
        rest = _longs([outside & ~sum(c) for c in combinations(nibbles, distance)])
        masks = _longs([inside & ~(1 << b) for b in segment])
        keys.append((i, masks, rest))

    def indexed(i: int, masks: Column) -> Column:
        return F.transform(
            masks,
            lambda m, j: F.struct(
                F.lit(i).alias("segment"), j.alias("bit"), F.col("fingerprint").bitwiseAND(m).alias("value")
            ),
        )

    index = exploded(prints, ["fingerprint"], F.concat(*(indexed(i, masks) for i, masks, _ in keys)))
    large_keys = large.withColumn("masks", F.element_at(F.array(*(m for _, m, _ in keys)), F.col("segment") + 1))
    large_keys = large_keys.select(
        "segment", F.posexplode(F.transform("masks", lambda m: F.col("value").bitwiseAND(m))).alias("bit", "value")
    )
    large_keys = sized(large_keys.distinct())
    on = ["segment", "bit", "value"]
    split = index.join(large_keys, on, "left_semi")
    rests = F.element_at(F.array(*(r for _, _, r in keys)), F.col("segment") + 1)
    split = split.select(
        "fingerprint",
        *on,
        F.posexplode(F.transform(rests, lambda m: F.col("fingerprint").bitwiseAND(m))).alias("part", "rest"),
    )
    whole = index.join(large_keys, on, "left_anti").select(
        "fingerprint", *on, F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")
    )

    def pairs(rows: DataFrame) -> DataFrame:
        a, b = (rows.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
        near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
        return a.join(b, [*on, "part", "rest"]).filter(near).select("a", "b")

    return pairs(whole).unionByName(pairs(split)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for every node that has an edge (``a``, ``b``).

    Each step hangs the larger neighbours of every node, then the smaller
    ones, on its least neighbour. The number of steps grows with the logarithm
    of the longest chain, not with its length.
    """
    edges = saved(edges)
    state = None
    while True:
        for larger in (True, False):
            both = edges.select("a", "b").union(edges.select("b", "a"))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
            if larger:
                moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                moved = both.filter("b < a").join(least, "a").select("b", "least")
                moved = moved.union(least.select("a", "least")).toDF("a", "b")
            edges = moved.filter("a <> b").distinct()
        edges = saved(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def grouped(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Each document with its ``fingerprint`` and the first document of its component.

    ``first`` is (doc_id is NULL, doc_id, text_key) of the document with the
    least id; ids compare before missing ones.
    """
    prints = saved(fingerprinted(docs, shingle))
    me = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min(me).alias("first")))
    roots = components(links(firsts.select("fingerprint"), distance))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = linked.groupBy("root").agg(F.min("first").alias("first"))
    leaders = linked.select("fingerprint", "root").join(leaders, "root").select("fingerprint", "first")
    return prints.join(leaders, "fingerprint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hex and ``component_id``.

    Defined cases: texts without words (NULL, empty) share fingerprint zero;
    repeated rows each get a row; a component in which no document has an id
    has a NULL ``component_id``; extra columns are ignored.
    """
    return grouped(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each component, with its own columns.

    Rows that repeat both its id and its text are copies too, and give one row.
    """
    key = F.struct("doc_id", "text_key")
    groups = saved(
        grouped(docs)
        .groupBy(key.alias("key"))
        .agg(F.count("*").alias("copies"), F.first(F.struct("first.doc_id", "first.text_key")).alias("first"))
    )
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key")
    )
    kept = keyed.join(sized(groups.filter("key <> first").select("key")), "key", "left_anti")
    repeated = sized(groups.filter("key = first AND copies > 1").select("key"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(once)
    return kept.select("doc.*")
