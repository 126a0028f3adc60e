"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Most phrases of a corpus are rare, so two passes find the frequent ones. The
first counts pairs of neighbouring words by hash. Each task sends a summary
per hash partition, and a partition merges its summaries by the Misra-Gries
rule: once over capacity, all counters lose the largest count that is left out.
The capacity exceeds the partition's mass divided by the threshold, so a counter
loses less than the threshold in all, and every frequent pair survives. The
survivors are marked in a bit table of fixed size.

The second pass counts exactly the phrases in which every pair of neighbours is
marked. A frequent phrase holds frequent pairs only, so none is missed, and
rare phrases that slip through are dropped by their exact count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import saved

LONGEST = 5
FREQUENT = 100
TOP = 2_000
#: The bit table has 2 to the power of this many bits (8 MB).
TABLE_BITS = 26
#: Text bytes per hash partition.
PARTITION_BYTES = 1 << 25
CHUNK_WORDS = 1 << 21
PIECE_BYTES = 1 << 22

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS, bytes(range(97, 123)) + b"\n" * len(_ENDS))
#: Stands between pieces; no word can be equal to it.
_BREAK = b"."


def _slices(text: bytes) -> Iterator[bytes]:
    """The text in slices that end where a piece ends, so that a huge text is never split whole."""
    end, start = re.compile(b"[" + re.escape(_ENDS) + b"]"), 0
    while start < len(text):
        cut = end.search(text, start + PIECE_BYTES)
        stop = cut.end() if cut else len(text)
        yield text[start:stop]
        start = stop


def _numbered(texts: pd.Series) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Chunks of texts as distinct words and the number of each word in order; 0 stands between pieces."""
    numbers: dict[bytes, int] = defaultdict()

    def start() -> list[np.ndarray]:
        numbers.clear()
        numbers.default_factory = numbers.__len__
        return [np.array([numbers[_BREAK]], dtype=np.int32)]

    chunk, size = start(), 0
    for text in texts:
        for part in _slices(text or b""):
            found = part.translate(_PLAIN).replace(b"\n", b" . ").split()
            chunk.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size > CHUNK_WORDS:
                yield list(numbers), np.concatenate([*chunk, chunk[0]])
                chunk, size = start(), 0
        chunk.append(np.zeros(1, dtype=np.int32))
    yield list(numbers), np.concatenate(chunk)


def _pair_hashes(lang: str, words: list[bytes], numbers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with the next."""
    seed = xxhash.xxh32_intdigest(lang.encode())
    own = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], dtype=np.uint64)
    mixed = (own * np.uint64(0x9E3779B97F4A7C15))[numbers[:-1]]
    mixed ^= own[numbers[1:]]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _summaries(partitions: int):
    """A function that counts word pairs by hash, with one row per chunk and hash partition."""

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, group in rows.groupby("lang"):
                for words, numbers in _numbered(group["text"]):
                    pair = (numbers[:-1] > 0) & (numbers[1:] > 0)
                    hashes = _pair_hashes(lang, words, numbers)[pair]
                    part = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(partitions)
                    found, counts = np.unique(part << np.uint64(32) | hashes >> np.uint64(32), return_counts=True)
                    parts, starts = np.unique(found >> np.uint64(32), return_index=True)
                    edges = np.append(starts, len(found))
                    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    yield pd.DataFrame(
                        {
                            "part": parts.astype(np.int64),
                            "keys": [found[c].astype(np.uint32).tobytes() for c in cuts],
                            "counts": [counts[c].astype(np.uint32).tobytes() for c in cuts],
                        }
                    )

    return summaries


def merged_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], threshold: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys, counts and loss of the Misra-Gries merge of (keys, counts).

    The true count of a key lies between its count and its count plus the loss, which is
    less than ``threshold``; keys without a counter occur at most as often as the loss.
    """
    capacity = sum(int(c.sum()) for _, c in summaries) // threshold + 1
    keys, counts, lost = np.array([], dtype=np.uint32), np.array([], dtype=np.int64), 0
    for more, n in summaries:
        keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([counts, n]), minlength=len(keys)).astype(np.int64)
        if len(keys) > capacity:
            least = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, lost = keys[counts > least], counts[counts > least] - least, lost + least
    return keys, counts, lost


def _marked(threshold: int):
    """A function that gives the bits of the pairs that may be frequent, as 64-bit words of the table."""

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        summaries = [(np.frombuffer(k, np.uint32), np.frombuffer(c, np.uint32)) for k, c in zip(rows["keys"], rows["counts"])]
        keys, counts, lost = merged_summaries(summaries, threshold)
        bits = np.unique(keys[counts + lost >= threshold] >> (32 - TABLE_BITS)).astype(np.int64)
        words, starts = np.unique(bits >> 6, return_index=True)
        values = np.uint64(1) << (bits & 63).astype(np.uint64)
        joined = np.bitwise_or.reduceat(values, starts) if len(bits) else values
        return pd.DataFrame({"word": words, "bits": joined.view(np.int64)})

    return marked


def _phrases(table, longest: int):
    """A function that counts words, and phrases made of marked pairs, in each chunk."""

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = table.value
        for rows in batches:
            for lang, group in rows.groupby("lang"):
                for words, numbers in _numbered(group["text"]):
                    names = np.array([w.decode(errors="replace") for w in words], dtype=object)
                    counts = np.bincount(numbers, minlength=len(words))
                    counts[0] = 0
                    yield _counted(lang, 1, names[counts > 0], counts[counts > 0])
                    place = (_pair_hashes(lang, words, numbers) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    marked = (bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                    marked &= (numbers[:-1] > 0) & (numbers[1:] > 0)
                    # ``code`` numbers the distinct phrases that begin at ``at``, so that equal phrases, and only those, meet.
                    at, code = np.flatnonzero(marked), numbers[:-1][marked].astype(np.int64)
                    for length in range(2, longest + 1):
                        inside = np.append(marked, False)[at + length - 2]
                        at, code = at[inside], code[inside]
                        _, first, code, n = np.unique(
                            code * len(words) + numbers[at + length - 1], return_index=True, return_inverse=True, return_counts=True
                        )
                        text = names[numbers[at[first]]]
                        for k in range(1, length):
                            text = text + " " + names[numbers[at[first] + k]]
                        yield _counted(lang, length, text, n)

    return phrases


def _counted(lang: str, length: int, phrases: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"lang": lang, "length": length, "phrase": phrases, "n": counts})


def phrase_counts(docs: DataFrame, threshold: int = FREQUENT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and exact count ``a`` of all words, and of all phrases found ``threshold`` times or more."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    summaries = texts.mapInPandas(_summaries(size // PARTITION_BYTES + 1), "part long, keys binary, counts binary")
    marks = summaries.groupBy("part").applyInPandas(_marked(threshold), "word long, bits long")
    # The table's size is fixed, so it can be sent to every task however large the corpus is.
    bits = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
    found = marks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits[found["word"].to_numpy(np.int64)] = found["bits"]
    table = spark.sparkContext.broadcast(bits.view(np.uint64))
    counted = texts.mapInPandas(_phrases(table, longest), "lang string, length int, phrase string, n long")
    counts = counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("a"))
    return counts.filter((F.col("length") == 1) | (F.col("a") >= threshold))


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, threshold: int = FREQUENT, top: int = TOP) -> DataFrame:
    """The first ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``n`` all words of the language. The cut at which the
    parts ``l`` and ``r`` explain the phrase best gives its score,
    floor(1000 a n / (l r)). A phrase that never occurs outside a longer candidate
    is left out.

    Defined cases: NULL texts are empty; a NULL language is ``und``; texts without
    words and an empty table give no rows; repeated rows count each time; other
    columns are ignored.
    """
    counts = saved(phrase_counts(docs, threshold))
    totals = counts.filter("length = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counts.filter(F.col("a") >= threshold)
    phrases = frequent.filter("length > 1").withColumn("words", F.split("phrase", " "))

    longer = phrases.filter("length > 2").select(
        "lang",
        "a",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.col("length") - 1),
                    lambda k: F.transform(F.sequence(F.lit(1), F.col("length") - k + 1), lambda i: _part(i, k)),
                )
            )
        ).alias("phrase"),
    )
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(covered, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a").drop("longer")

    cuts = own.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    known = frequent.select("lang", "phrase", "a")
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    # Products of counts pass 64 bits; decimals keep them exact.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0)) AS DECIMAL(38,0)) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("*", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    # The best of each share first, so that no task sorts a whole language.
    for keys in (["lang", spread], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
