"""Allowing or blocking urls: by rules where one fits, else by a learnt model.

The urls that rules decide are the labelled examples. Gradient-boosted trees
learn from how such urls are written and judge the ones that no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import let, saved, sized

#: (verdict, rule): a host with all its subdomains, then how the path begins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TREES = 20
DEPTH = 4
#: Distinct labelled urls used for fitting, chosen by hash.
MAX_TRAINING_ROWS = 20_000
SEED = 42
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """The host (1) or path (2) after the first ``://``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, or NULL. ``rules`` is a short list kept by hand."""
    choices = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    chars = F.array_distinct(F.split(text, ""))
    shares = F.transform(F.array_remove(chars, ""), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """Length, depth, digit share, entropy, parameters, labels of the host and hyphens."""
    url = F.coalesce(url, F.lit(""))
    return [
        F.length(url).cast("double"),
        F.regexp_count(path, F.lit("/")).cast("double"),
        F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        let(url, _entropy),
        F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
        F.regexp_count(host, F.lit(r"\.")).cast("double"),
        F.regexp_count(host, F.lit("-")).cast("double"),
    ]


def judged(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    Defined cases: a NULL url has an empty host and path and no rule. If the
    rules decide no url, the rest is allowed; if they decide all the same way,
    the rest follows. Repeated rows each get a row; extra columns are ignored.
    """
    split = pages.select(
        "page_id", "url", F.translate(url_part(F.col("url"), 1), _UPPER, _LOWER).alias("host"), url_part(F.col("url"), 2).alias("path")
    )
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    table = F.create_map(*(F.lit(x) for pair in verdicts.items() for x in pair))
    features = F.array(*lexical_features(F.col("url"), F.col("host"), F.col("path")))
    urls = saved(
        split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).select(
            "page_id",
            "host",
            "path",
            "rule",
            F.try_element_at(table, "rule").alias("ruled"),
            F.substring_index("host", ".", -1).alias("suffix"),
            F.xxhash64("url").alias("url_key"),
            features.alias("features"),
        )
    )

    # What a suffix says: its share of the labelled urls and how many of them are blocked.
    blocked = (F.col("ruled") == "block").cast("double")
    labelled = urls.filter("ruled IS NOT NULL").select("url_key", "suffix", "features", blocked.alias("label")).distinct()
    total, bad = labelled.agg(F.count("*"), F.sum("label")).first()
    if not total or bad in (0, total):
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("block" if bad else "allow")).alias("verdict"))
    suffixes = labelled.groupBy("suffix").agg(
        (F.count("*") / total).alias("share"), ((F.sum("label") + bad / total) / (F.count("*") + 1)).alias("blocked")
    )
    suffixes = sized(suffixes)

    def vectors(rows: DataFrame) -> DataFrame:
        known = F.array(F.coalesce("share", F.lit(0.0)), F.coalesce("blocked", F.lit(bad / total)))
        return rows.join(suffixes, "suffix", "left").withColumn("features", array_to_vector(F.concat("features", known)))

    sample = vectors(labelled.orderBy("url_key", "label").limit(MAX_TRAINING_ROWS)).select("features", "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(saved(sample))
    learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(vectors(urls)).select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"))
