"""Personal data in texts: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, card and phone numbers that fit a strict
pattern are certain. They serve as seeds: the word before them and the two words
before them are lexical patterns, linked to the identifiers they introduce. Over a few rounds a
pattern is believed as far as its identifiers are, and an uncertain identifier
as far as the better of its patterns is. Patterns that end up trusted, and were seen with
enough different seeds, turn the loosely written identifiers after them, such
as a phone number without its country code, into findings.

A text is searched once. What is found is small, and Spark scores it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved, sized

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
ROUNDS = 3
MIN_SEEDS = 5
MIN_TRUST = 0.8
#: Digits of a loosely written phone number; a longer number is taken for a card.
LOOSE_PHONE = (7, 15)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(r"\(?[0-9][0-9\x20()./-]*[0-9]")
_AT = re.compile(r"@|\(at\)|\[at\]")
_SPACE = re.compile(r"\s")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything that fits a strict pattern, by kind, then start.

    Each search takes time in proportion to the text, also for endless runs of letters or digits.
    """
    spans: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((EMAIL, start, m.end()))
            last = m.end()
    for m in _DOTTED.finditer(text) if "." in text else ():
        parts, at = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                spans.append((IP, at, end))
            at = end + 1
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append((CARD, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((PHONE, *m.span()))
    return spans


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Whole tokens that might identify someone and overlap nothing in ``taken``."""
    found, last = [], 0
    for m in _AT.finditer(text):
        if m.start() >= last:
            start = m.start()
            while start > last and not text[start - 1].isspace():
                start -= 1
            end = _SPACE.search(text, m.end())
            last = end.start() if end else len(text)
            if start < m.start() and m.end() < last:
                found.append((EMAIL, start, last))
    for m in _LOOSE_NUMBER.finditer(text):
        if m.end() - m.start() >= LOOSE_PHONE[0]:
            alone = not (text[m.start() - 1 : m.start()].isalnum() or text[m.end() : m.end() + 1].isalnum())
            n = len(_digits(m[0]))
            if alone and n >= LOOSE_PHONE[0]:
                found.append((PHONE if n <= LOOSE_PHONE[1] else CARD, *m.span()))
    if not found:
        return found
    # Both lists hold spans that do not overlap within a kind, so one sweep in order of start suffices.
    kept, ordered, i, reach = [], sorted((s, e) for _, s, e in taken), 0, 0
    for kind, start, end in sorted(found, key=lambda x: x[1]):
        while i < len(ordered) and ordered[i][0] < end:
            reach = max(reach, ordered[i][1])
            i += 1
        if reach <= start:
            kept.append((kind, start, end))
    return kept


def _mentions(text: str) -> list[tuple]:
    """All spans with whether they are certain, the patterns before them and a hash of the identifier."""
    certain = certain_spans(text)
    loose = loose_spans(text, certain)
    words = list(_WORD.finditer(text)) if certain or loose else []
    ends, rows = [w.end() for w in words], []
    for sure, spans in ((True, certain), (False, loose)):
        for kind, start, end in spans:
            place = bisect_right(ends, start)
            before = [w.group().lower() for w in words[max(0, place - 2) : place]]
            patterns = [" ".join(before[i:]) for i in range(len(before))]
            name = re.sub(r"[\W_]+", "", text[start:end]).lower()
            value = xxhash.xxh64_intdigest(name.encode("utf-8", "replace")) - (1 << 63)
            rows.append((kind, start, end, sure, patterns, value))
    return rows


_MENTIONS = "array<struct<kind:int,start:int,end:int,sure:boolean,patterns:array<string>,value:bigint>>"


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of the contexts that reliably introduce that kind.

    ``mentions`` has ``kind``, ``patterns``, ``value`` and ``sure``. Copies of a text count once.
    """
    contexts = saved(mentions.filter(F.size("patterns") > 0).select("patterns", "kind", "value", "sure").distinct())
    edges = saved(contexts.select(F.explode("patterns").alias("pattern"), "kind", "value", "sure").distinct())
    unsure = contexts.filter("NOT sure").select("patterns", "kind", "value", F.explode("patterns").alias("pattern"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("all"))
    belief = edges.withColumn("belief", F.col("sure").cast("double"))
    for _ in range(ROUNDS):
        trust = belief.groupBy("pattern", "kind").agg(
            F.sum("belief").alias("believed"), F.sum(F.col("sure").cast("int")).alias("seeds")
        )
        trust = trust.join(sizes, "pattern").select("pattern", "kind", "seeds", (F.col("believed") / F.col("all")).alias("trust"))
        best = unsure.join(trust, ["pattern", "kind"]).groupBy("patterns", "kind", "value").agg(F.max("trust").alias("trust"))
        values = best.groupBy("kind", "value").agg(F.avg("trust").alias("trust"))
        belief = edges.join(values, ["kind", "value"], "left").withColumn(
            "belief", F.when(F.col("sure"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        )
        belief = saved(belief.drop("trust"))
    return trust.filter((F.col("seeds") >= MIN_SEEDS) & (F.col("trust") >= MIN_TRUST)).select("pattern", "kind")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, the ``certain`` spans and ``spans`` with those that context adds.

    Both are arrays of (kind, start, end) by kind, then start; ``kind`` is the
    place in ``KINDS``, positions count code points and ``end`` is exclusive.
    Defined cases: a NULL text is empty; repeated rows each get a row; extra
    columns are ignored.
    """

    @F.pandas_udf(_MENTIONS)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_mentions(t.decode("utf-8", "replace")) if t else [] for t in batch], dtype=object)

    texts = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), found(F.col("text").cast("binary")).alias("mentions"))
    )
    key = F.struct("doc_id", "text_key").alias("key")
    mentions = texts.select(key, F.explode("mentions").alias("m")).select("key", "m.*")
    chosen = sized(trusted_patterns(mentions))
    span = F.struct("kind", "start", "end")
    unsure = mentions.filter("NOT sure").select("key", "kind", "start", "end", F.explode("patterns").alias("pattern"))
    added = unsure.join(chosen, ["pattern", "kind"], "left_semi")
    added = added.groupBy("key").agg(F.collect_set(span).alias("added"))

    certain = F.transform(F.filter("mentions", lambda m: m["sure"]), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    everything = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.concat("certain", "added"))
    return (
        texts.select(key, certain.alias("certain"))
        .join(added, "key", "left")
        .select("key.doc_id", "key.text_key", "certain", F.sort_array(everything).alias("spans"))
    )


def count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask(text: str, spans: list) -> str:
    """The text with each span replaced by its kind, as in <EMAIL>; overlapping spans become one."""
    parts, last = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= last:
            parts += [text[last:start], f"<{KINDS[kind].upper()}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def masked(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all other columns stay.

    Defined cases: a NULL text stays NULL; rows equal in id and text are masked
    alike; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask(t.decode("utf-8", "replace"), s) for t, s in zip(texts, spans)], dtype=object)

    found = personal_spans(docs).filter(F.size("spans") > 0)
    found = sized(found.select(F.struct("doc_id", "text_key").alias("key"), "spans").dropDuplicates(["key"]), F.size("spans"))
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key")
    )
    both = keyed.join(found, "key", "left")
    clean = both.filter("spans IS NULL").select("doc.*")
    hit = both.filter("spans IS NOT NULL").withColumn("text", replaced(F.col("doc.text").cast("binary"), "spans"))
    return clean.unionByName(hit.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)))
