"""Benchmark passages in training texts, found by winnowing.

A passage of ``WINDOW`` words that a text shares with a benchmark item is a
leak. Comparing every window would move the whole corpus, so each window is
represented by the least hash of its ``GRAM``-word runs. Neighbouring windows
mostly share that hash, and equal windows always do, so a join on the kept
hashes misses no shared window. The hits are then extended: the words around
each one are cut into full windows and compared word by word.

Items shorter than a window count as one window of their own length. For the
lengths that occur among them, texts are searched by a hash of exactly that
many words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import BROADCAST_ROWS, exploded, let, saved, sized, window_hashes

WINDOW = 10
GRAM = 5
#: Distinct fingerprints up to which they are broadcast, some 50 MB. They stand for about three times as many windows.
BROADCAST_FINGERPRINTS = 1_000_000
#: What separates words: every ASCII character but letters and digits.
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEYS = ["doc_id", "text_key"]


def _lower(word: Column) -> Column:
    """Only A-Z lower-cased; pure ASCII words, the most, take the faster function."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def item_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other script, with A-Z lower-cased."""
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAK), ""), _lower)


def _least_hashes(ws: Column) -> Column:
    """For each window of words, in order, the least hash of its ``GRAM``-word runs."""
    near = range(1, WINDOW - GRAM + 1)
    return let(
        window_hashes(ws, GRAM),
        lambda g: F.slice(
            F.transform(g, lambda x, i: F.least(x, *(F.get(g, i + k) for k in near))),
            F.lit(1),
            F.greatest(F.size(g) - (WINDOW - 1), F.lit(0)),
        ),
    )


def _joined(ws: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(ws, start + 1, length), " ")


def _stretches(ws: Column) -> Column:
    """Runs of windows with the same least hash, as (fingerprint, start, words).

    ``words`` holds the text of all windows of the run. A text shorter than a
    window has none.
    """

    def runs(mins: Column) -> Column:
        firsts = F.filter(
            F.transform(mins, lambda m, i: F.when((i == 0) | (F.get(mins, i - 1) != m), i)), lambda i: i.isNotNull()
        )
        return let(
            firsts,
            lambda fs: F.transform(
                fs,
                lambda at, k: F.struct(
                    F.get(mins, at).alias("fingerprint"),
                    at.alias("start"),
                    _joined(ws, at, F.coalesce(F.get(fs, k + 1), F.size(mins)) - at + (WINDOW - 1)).alias("words"),
                ),
            ),
        )

    return let(_least_hashes(ws), runs)


def _exact(ws: Column, length: int) -> Column:
    """Every run of ``length`` words, as (fingerprint, start, words)."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(ws) - length),
        lambda i: let(
            _joined(ws, i, length),
            lambda w: F.struct(F.xxhash64(F.lit(length), w).alias("fingerprint"), i.alias("start"), w.alias("words")),
        ),
    )
    return F.when(F.size(ws) >= length, runs)


def _cut(length: int) -> Callable[[Column], Column]:
    return _stretches if length == WINDOW else (lambda ws: _exact(ws, length))


def _windows(stretches: DataFrame, length: int, keys: list[str]) -> DataFrame:
    """The stretches cut into windows of ``length`` words: ``keys``, ``at``, ``length`` and ``window``."""
    cut = let(
        F.struct(F.col("start").alias("start"), F.split("words", " ").alias("words")),
        lambda s: F.transform(
            F.sequence(F.lit(0), F.size(s["words"]) - length),
            lambda i: F.struct((s["start"] + i).alias("at"), _joined(s["words"], i, length).alias("window")),
        ),
    )
    return exploded(stretches, keys, cut).withColumn("length", F.lit(length))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """All windows of all items: ``item_id``, ``fingerprint``, ``length``, ``window``."""
    texts = items.select("item_id", item_words(F.col("text")).alias("ws"))
    long = exploded(texts, ["item_id"], let(F.col("ws"), _stretches))
    long = _windows(long, WINDOW, ["item_id", "fingerprint"])
    short = texts.filter(F.size("ws").between(1, WINDOW - 1)).select(
        "item_id", F.size("ws").alias("length"), F.array_join("ws", " ").alias("window")
    )
    short = short.withColumn("fingerprint", F.xxhash64("length", "window"))
    return long.drop("at").unionByName(short).distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the words; the key, a hash, tells apart texts that share an id."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), item_words(F.col("text")).alias("ws"))


def _prints(ws: Column, lengths: list[int]) -> Column:
    """The distinct fingerprints of a text for windows of the given lengths."""
    kinds = [_least_hashes(ws) if n == WINDOW else F.transform(_exact(ws, n), lambda s: s["fingerprint"]) for n in lengths]
    return F.array_distinct(F.concat(*(F.coalesce(k, F.array().cast("array<bigint>")) for k in kinds)))


def screened(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each document with ``n_words`` and ``suspect``: whether it shares a fingerprint with the benchmark."""
    lengths = sorted(n for (n,) in windows.select("length").distinct().collect()) or [WINDOW]
    texts = _keyed(docs).select(
        *_KEYS,
        let(F.col("ws"), lambda w: F.struct(F.size(w).alias("n_words"), _prints(w, lengths).alias("prints"))).alias("t"),
    )
    prints = texts.select(*_KEYS, "t.n_words", F.explode_outer("t.prints").alias("fingerprint"))
    known = sized(windows.select("fingerprint", F.lit(True).alias("known")).distinct(), most=BROADCAST_FINGERPRINTS)
    return (
        prints.join(known, "fingerprint", "left")
        .groupBy(*_KEYS, "n_words")
        .agg((F.count("known") > 0).alias("suspect"))
    )


def _small(windows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Marks tables that have no more rows than ``windows`` for broadcast, if those are few."""
    return F.broadcast if windows.count() <= BROADCAST_ROWS else (lambda table: table)


def occurrences(docs: DataFrame, suspects: DataFrame, windows: DataFrame) -> DataFrame:
    """Where benchmark ``windows`` occur in the suspects: ``doc_id``, ``text_key``, ``at``, ``length``, ``item_id``."""
    mark = _small(windows)
    key = F.struct(*_KEYS)
    chosen = sized(suspects.select(key.alias("key")).distinct())
    texts = docs.withColumn("text_key", F.xxhash64("text")).select(key.alias("key"), "text")
    texts = _keyed(texts.join(chosen, "key", "left_semi").select("key.doc_id", "text"))
    found = []
    # At most WINDOW lengths exist, whatever the size of the benchmark.
    for (length,) in windows.select("length").distinct().collect() or [(WINDOW,)]:
        stretches = exploded(texts, _KEYS, let(F.col("ws"), _cut(length)))
        own = windows.filter(F.col("length") == length)
        hits = stretches.join(mark(own.select("fingerprint").distinct()), "fingerprint", "left_semi")
        exact = _windows(hits, length, _KEYS).join(mark(own.select("item_id", "window").distinct()), "window")
        found.append(exact.select(*_KEYS, "at", "length", "item_id"))
    return reduce(DataFrame.unionByName, found)


def _covered(spans: Column) -> Column:
    """Words inside the union of ordered spans (at, length)."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["at"] + s["length"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["at"] + s["length"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with its words, the words hit and the items found in it.

    Defined cases: a NULL text has no words; an item without words matches
    nothing; an item without an id marks words but is not counted; rows equal
    in id and text give one row; repeated items count once; extra columns are
    ignored.
    """
    windows = saved(benchmark_windows(items))
    texts = saved(screened(docs, windows))
    hits = (
        occurrences(docs, texts.filter("suspect"), windows)
        .groupBy(F.struct(*_KEYS).alias("key"))
        .agg(
            _covered(F.sort_array(F.collect_set(F.struct("at", "length")))).alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    return texts.select(F.struct(*_KEYS).alias("key"), "n_words").join(hits, "key", "left").select(
        "key.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    windows = saved(benchmark_windows(items))
    suspects = saved(screened(docs, windows).filter("suspect"))
    leaking = sized(occurrences(docs, suspects, windows).select(F.struct(*_KEYS).alias("key")).distinct())
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    return keyed.join(leaking, "key", "left_anti").select("doc.*")
