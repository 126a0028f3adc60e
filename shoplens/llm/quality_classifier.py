"""A quality score from a sparse ensemble of learnt rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
tree's root is a rule such as "few symbols and short words". A logistic
regression with a lasso penalty keeps the rules that matter, and those become
one Spark column, so scoring the corpus needs no model and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import let, saved
from shoplens.llm.quality_rules import measures

TREES = 20
DEPTH = 3
PENALTY = 0.001
#: Labelled texts used for fitting, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
GOOD = 0.7
SEED = 42

#: A comparison of one statistic with a value: (statistic, is greater, value).
Condition = tuple[int, bool, float]


def statistics(text: Column) -> Column:
    """What the rules may compare, as an array of numbers; all are defined for an empty text."""
    return let(
        measures(text),
        lambda m: F.array(
            F.log1p(m["n_words"]),
            m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
            m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
            m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
            m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
            m["n_words"] / F.greatest(m["n_lines"], F.lit(1)),
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions over an array of statistics."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, stats: Column) -> Column:
        """The chance that a text is good, between 0 and 1."""
        total = reduce(lambda a, r: a + F.when(holds(r[0], stats), r[1]).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    compared = (F.get(stats, F.lit(i)) > v if greater else F.get(stats, F.lit(i)) <= v for i, greater, v in rule)
    return reduce(lambda a, b: a & b, compared)


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """The distinct paths, inner ones included, in Spark's printed form of a tree ensemble."""
    paths: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            path = [p for p in path if p[0] < indent] + [(indent, (int(found[2]), found[3] == ">", float(found[4])))]
            paths[tuple(c for _, c in path)] = None
        elif line.lstrip().startswith("Tree "):
            path = []
    return list(paths)


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Learns from ``stats`` and ``label`` (0 or 1). With one class only, the score is that class's share."""
    rows = saved(labelled.select(array_to_vector("stats").alias("features"), "stats", F.col("label").cast("double").alias("label")))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(0.0 if not n else (5.0 if good else -5.0))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="all", subsamplingRate=0.5, seed=SEED)
    rules = tree_paths(forest.fit(rows).toDebugString)
    if not rules:
        return RuleEnsemble(0.0)
    met = F.array(*(holds(rule, F.col("stats")).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100)
    model = lasso.fit(saved(rows.select(array_to_vector(met).alias("features"), "label")))
    weights = model.coefficients.toArray()
    return RuleEnsemble(float(model.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every text, learnt from ``labels`` (doc_id, label).

    Each text is measured once; labels meet the small table of statistics.
    Defined cases: a NULL text counts as empty; NULL labels are ignored;
    repeated rows each get a score; extra columns are ignored.
    """
    stats = saved(docs.select("doc_id", statistics(F.col("text")).alias("stats")))
    known = labels.filter("label IS NOT NULL").select("doc_id", "label")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_ROWS)
    model = fit(stats.join(known, "doc_id"))
    return stats.select("doc_id", model.score(F.col("stats")).alias("score"))
