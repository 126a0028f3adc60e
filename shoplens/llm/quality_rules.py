"""Quality rules whose limits follow the text of each language and source.

Fixed cutoffs suit one kind of text and misjudge others. Here each measure
of a text is compared with limits taken from mergeable quantile sketches of
its own (language, source) group. They start from quantiles on the far side
from the junk, which shifts them only where most texts are junk. Only outliers of a
group are rejected, so a group of clean texts keeps all of them.

A source may differ from the others by nature: code is full of symbols. Then even
its plainest texts have the trait, and its limits stand on their own. In a
group that mixes texts with and without the trait, or a small one, those with it may be
junk, so its limit may not exceed the limit over all texts by more than ``SLACK``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import SPACE, let, saved, sized, window_hashes, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Two quantiles that give an upper limit; a lower one mirrors them.
QUANTILES = (0.1, 0.3)
#: Spreads between the two quantiles that a measure may lie beyond the inner one.
FENCE = 20.0
#: Least distance from that quantile to a limit, per measure, so that uniform groups keep small deviations.
MARGINS = {"symbol_rate": 0.25, "repeated_line_rate": 0.5, "capital_rate": 0.12, "word_length": 2.0, "repeated_word_rate": 0.1}
#: Texts from which on a group can differ by nature; its outer quantile is then within ``LIKE`` times the inner one.
STEADY_TEXTS = 30
LIKE = 2.0
#: Times the limit over all texts that the limit of any other group may reach. The length of words differs by language, the rest hardly.
SLACK = dict.fromkeys(MARGINS, 1.2) | {"word_length": 2.0}
#: Upper limits for every measure, and a lower one for the length of words.
FENCE_NAMES = [*(f"{name}_max" for name in MARGINS), "word_length_min"]
SKETCH_SIZE = 400


def _repeated_positions(hashes: Column) -> Column:
    """Start positions, in order, of the windows whose hash occurs more than once."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(ps: Column, p: Column, at: Column) -> Column:
        return F.coalesce(F.get(ps, at)["h"] == p["h"], F.lit(False))

    return F.sort_array(
        let(
            pairs,
            lambda ps: F.transform(
                F.filter(ps, lambda p, i: same(ps, p, i - 1) | same(ps, p, i + 1)), lambda p: p["i"]
            ),
        )
    )


def covered(starts: Column, length: int) -> Column:
    """Number of positions covered by stretches of ``length`` that begin at the ordered ``starts``."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + length - F.greatest(a["end"] - s, F.lit(0))).alias("n"), (s + length).alias("end")
        ),
        lambda a: a["n"].cast("long"),
    )


def repeated_words(ws: Column) -> Column:
    """Words inside windows of 8 words that the text holds at least twice."""
    return let(
        window_hashes(ws, WINDOW),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            covered(_repeated_positions(h), WINDOW)
        ),
    )


def measures(text: Column) -> Column:
    """Counts over a whole text as one struct; a NULL text counts as empty.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line,
    ``n_capitals`` the letters A-Z, ``n_repeats`` words equal to the one before them.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    of_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.length(F.array_join(w, "")).alias("chars"),
            repeated_words(w).alias("repeated"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("repeats"),
        ),
    )
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    counts = F.struct(
        of_words.alias("w"),
        of_lines.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
    )
    return let(
        counts,
        lambda c: F.struct(
            c["w"]["n"].cast("long").alias("n_words"),
            c["w"]["chars"].cast("long").alias("word_chars"),
            c["symbols"].cast("long").alias("n_symbols"),
            (c["l"]["n"] - c["l"]["distinct"]).cast("long").alias("n_dup_lines"),
            c["w"]["repeated"].alias("n_repeat_words"),
            c["l"]["n"].cast("long").alias("n_lines"),
            c["capitals"].cast("long").alias("n_capitals"),
            c["w"]["repeats"].cast("long").alias("n_repeats"),
        ),
    )


def _rates(m: Column) -> dict[str, Column]:
    # A text without words is rejected by its length and shapes no limit.
    n = F.nullif(m["n_words"], F.lit(0))
    return {
        "symbol_rate": m["n_symbols"] / n,
        "repeated_line_rate": m["n_dup_lines"] / F.nullif(m["n_lines"], F.lit(0)),
        "capital_rate": m["n_capitals"] / F.nullif(m["word_chars"], F.lit(0)),
        "word_length": m["word_chars"] / n,
        "repeated_word_rate": m["n_repeats"] / n,
    }


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them inside repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def measured(docs: DataFrame) -> DataFrame:
    """The documents with their measures as one more column, ``measures``."""
    return docs.withColumn("measures", measures(F.col("text")))


def _quantiles(name: str) -> list[Column]:
    """The outer and the inner quantile, on the far side from a limit, of the sketch that it is taken from."""
    filled = F.when(F.kll_sketch_get_n_double(name[:-4]) > 0, F.col(name[:-4]))
    return [F.kll_sketch_get_quantile_double(filled, F.lit(q if name.endswith("_max") else 1 - q)) for q in QUANTILES]


def _fences() -> list[Column]:
    """The limits that the sketches of one row imply."""
    fences = []
    for name in FENCE_NAMES:
        outer, inner = _quantiles(name)
        reach = F.greatest(FENCE * F.abs(inner - outer), F.lit(MARGINS[name[:-4]]))
        fences.append((inner + reach if name.endswith("_max") else inner - reach).alias(name))
    return fences


def _by_nature(name: str) -> Column:
    """Whether nearly all texts of a large group have the measured trait alike."""
    outer, inner = _quantiles(name)
    alike = (outer > 0) & (F.greatest(outer, inner) <= LIKE * F.least(outer, inner))
    return (F.kll_sketch_get_n_double(name[:-4]) >= STEADY_TEXTS) & F.coalesce(alike, F.lit(False))


def group_limits(texts: DataFrame) -> DataFrame:
    """Limits per (lang, source) of measured texts; NULL is a language or source of its own.

    The sketches of the groups merge into the sketch over all texts. Texts
    that fail the base rules shape no limit.
    """
    usable = let(
        F.col("measures"),
        lambda m: F.when(~base_failed(m), F.struct(*(r.alias(k) for k, r in _rates(m).items()))),
    )
    rates = texts.select("lang", "source", F.explode_outer(F.array(usable)).alias("rates"))
    rates = rates.filter("rates IS NOT NULL").select("lang", "source", "rates.*")
    sketches = saved(
        rates.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(k, F.lit(SKETCH_SIZE)).alias(k) for k in MARGINS))
    )
    everything = sketches.agg(*(F.kll_merge_agg_double(k, F.lit(SKETCH_SIZE)).alias(k) for k in MARGINS))
    overall = everything.select(*_fences()).first()

    limits = []
    for name, fence in zip(FENCE_NAMES, _fences()):
        if name.endswith("_max"):
            bounded = F.least(fence, F.lit(SLACK[name[:-4]] * overall[name] if overall[name] is not None else None))
        else:
            bounded = F.greatest(fence, F.lit(overall[name] / SLACK[name[:-4]] if overall[name] is not None else None))
        # Rounding keeps the limits the same when sketches merge in another order.
        limits.append(F.round(F.when(_by_nature(name), fence).otherwise(bounded), 2).alias(name))
    return sketches.select("lang", "source", *limits)


def _outliers(m: Column) -> Column:
    """Names of the measures beyond the ``limits`` beside them."""
    rates = _rates(m)
    found = [F.when(rate > F.col(f"limits.{name}_max"), name) for name, rate in rates.items()]
    found.append(F.when(rates["word_length"] < F.col("limits.word_length_min"), "word_length"))
    return F.array_compact(F.array(*found))


def _with_limits(texts: DataFrame, limits: DataFrame) -> DataFrame:
    """The texts with the ``limits`` of their group; none if it has no limits."""
    own = limits.select(F.struct(*limits.columns).alias("limits"))
    same_group = texts["lang"].eqNullSafe(F.col("limits.lang")) & texts["source"].eqNullSafe(F.col("limits.source"))
    return texts.join(own, same_group, "left")


def judged(texts: DataFrame, limits: DataFrame) -> DataFrame:
    """Measured texts with ``base_failed``, ``outlier_in`` and ``kept``.

    ``outlier_in`` names the measures beyond their limits. A text of a group
    without limits is judged by the base rules alone.
    """
    return (
        _with_limits(texts, limits)
        .withColumn("base_failed", base_failed(F.col("measures")))
        .withColumn("outlier_in", _outliers(F.col("measures")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outlier_in") == 0))
        .drop("limits")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    Defined cases: a NULL text has no words and fails; repeated rows are each
    judged; extra columns are ignored; an empty table gives an empty result.
    """
    texts = saved(measured(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    return judged(texts, sized(group_limits(texts))).select(
        "doc_id",
        *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "outlier_in",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Measures are computed once for the limits and again while filtering, so
    that no text is shuffled.
    """
    texts = docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang", "source")
    limits = sized(group_limits(measured(texts.select("text", "lang", "source"))))
    # Measured inside one expression: a filter on a column would repeat the work for each use of it.
    good = let(measures(F.col("text")), lambda m: ~base_failed(m) & (F.size(_outliers(m)) == 0))
    return _with_limits(texts, limits).filter(good).select("doc.*")
