"""Licence notices in texts, by a trained paragraph classifier.

A sparse logistic regression over single words and word pairs tells ordinary text
from notices and names the licence family. It judges every paragraph, across its
line breaks, in short overlapping passages, so that long paragraphs hide no notice.
Known notices only sharpen this: where a paragraph holds most words of one, exactly
these words are judged, and a family counts only if the words are like one of its
notices. Other notices are of the family "unknown".

The model is trained on variants of known notices, on notices with made-up licence
names for the family "unknown", and on ordinary passages of the corpus. The score a
notice must reach is set on examples that the model has not seen.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import exploded, saved, words

#: Usual notices of common licence families.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "To use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software",
        "The software is provided as is, without warranty of any kind, express or implied",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is distributed in the hope that it will be useful, but without any warranty",
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 2.1",),
    "bsd": (
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "cc-by": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc0": ("Released under CC0 1.0 Universal", "To the extent possible under law, the author has waived all copyright and related rights"),
    "public-domain": (
        "This work is in the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3",),
    "epl": ("This program is made available under the terms of the Eclipse Public License 2.0",),
    "isc": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission",
    ),
}
#: Wordings of notices that name no family above; the gap stands for any name.
OTHER_NOTICES = (
    "Licensed under the {} License",
    "Released under the {} License",
    "Distributed under the {} License",
    "This work is licensed under the {} License, version 2",
    "Available under the terms of the {} License",
    "Use of this file is governed by the {} License",
    "Copyright (c) 2020 {}",
    "Copyright 2020 {}",
    "Unauthorized copying of this file is strictly prohibited {}",
)
#: Sentences that share words with notices and license nothing.
NOT_NOTICES = (
    "You need a valid license to drive this car",
    "The work was released under pressure from the public",
    "The general public may use this file at work",
    "Permission to enter was granted to any person at the door",
    "A new version of the software is released",
    "This work is in the museum and the other work is in the public library",
    "All the rights of citizens were reserved for a few",
    "The driver is licensed under the rules of the road",
    "The book was released under the name of the author",
    "The copyright law of 2019 protects authors",
)
ORDINARY, UNKNOWN = "", "unknown"
#: Classes of the model.
FAMILIES = (ORDINARY, UNKNOWN, *NOTICES)
VARIANTS = 40
#: Texts, chosen by hash, that each give one passage to learn ordinary text from.
MAX_ORDINARY_TEXTS = 2_000
#: Words judged at a time, and how far apart such passages begin.
PASSAGE, STEP = 24, 12
#: Share of a notice's words that a window must hold.
CONFIRMED = 0.6
#: Share of held-out finds that must be notices.
PRECISION = 0.99
PENALTY = 0.0005
SEED = 42
_WORD = re.compile(r"[^\W_]+")
_YEAR = re.compile(r"(?<!\d)(?:19|20)\d\d(?!\d)")


def tokens(text: str) -> list[str]:
    """Lower-case words; years are alike, and so are the spellings of licence and of the copyright sign."""
    return _WORD.findall(_YEAR.sub("1999", text.lower().replace("licenc", "licens").replace("©", " copyright ")))


def terms(ws: list[str]) -> set[str]:
    """Words and pairs of neighbouring words."""
    return {*ws, *(f"{a} {b}" for a, b in zip(ws, ws[1:]))}


def _variants(notice: str, rng: random.Random) -> Iterator[str]:
    """The notice itself, then copies that lack a few words or run on. A gap gets a new made-up name each time."""
    yield notice.replace("{}", "")
    for _ in range(VARIANTS - 1):
        name = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(rng.randint(1, 3)))
        kept = [w for w in notice.replace("{}", name).split() if rng.random() > 0.1]
        yield " ".join([*rng.sample(("copyright", "see", "all", "files", "the", "project"), rng.randint(0, 2)), *kept])


class Notice:
    """The words of a notice, how many of them a window must hold, and the window's length."""

    def __init__(self, text: str):
        ws = tokens(text)
        self.words = frozenset(ws)
        self.least = math.ceil(CONFIRMED * len(self.words))
        self.reach = len(ws) * 3 // 2 + 4

    def windows(self, ws: list[str], near: list[int]) -> Iterator[tuple[int, int, int]]:
        """(words found, start, end) of the windows with enough words, around the positions ``near``."""
        inside, held, left, done = [], Counter(), 0, 0
        for at in near:
            for i in range(max(done, at - self.reach + 1), min(at + self.reach, len(ws))):
                if ws[i] in self.words:
                    inside.append(i)
                    held[ws[i]] += 1
                    while i - inside[left] >= self.reach or held[ws[inside[left]]] > 1:
                        held[ws[inside[left]]] -= 1
                        left += 1
                    found = len(inside) - left
                    if found >= self.least:
                        yield found, inside[left], i + 1
            done = max(done, min(at + self.reach, len(ws)))


class LicenseModel:
    """Finds notices in paragraphs and names their family.

    ``common`` counts the words of ordinary text. A window with enough words of a
    known notice holds at least one of its rarest few, so only their surroundings
    are compared with it.
    """

    def __init__(self, common: Counter):
        self.weights: dict[str, np.ndarray] = {}
        self.gains: dict[str, float] = {}
        self.intercept = np.zeros(len(FAMILIES))
        self.threshold = 0.5
        self.notices = {f: [Notice(n) for n in NOTICES[f]] for f in NOTICES}
        self.notices[UNKNOWN] = [Notice(n.replace("{}", "")) for n in OTHER_NOTICES]
        self.keys: dict[str, list[Notice]] = {}
        for notice in (n for ns in self.notices.values() for n in ns):
            rarest = sorted(notice.words, key=lambda w: (common[w], w))
            for w in rarest[: len(notice.words) - notice.least + 1]:
                self.keys.setdefault(w, []).append(notice)

    def candidates(self, ws: list[str]) -> list[tuple[int, int]]:
        """Start and end of the windows most like a notice, in order and without overlaps."""
        if self.keys.keys().isdisjoint(ws):
            return []
        near: dict[Notice, list[int]] = {}
        for i, w in enumerate(ws):
            for notice in self.keys.get(w, ()):
                near.setdefault(notice, []).append(i)
        windows = [(-n, -n / len(notice.words), end - start, start) for notice, at in near.items() for n, start, end in notice.windows(ws, at)]
        taken, chosen = bytearray(len(ws)), []
        for _, _, length, start in sorted(windows):
            if not any(taken[start : start + length]):
                taken[start : start + length] = b"\1" * length
                chosen.append((start, start + length))
        return sorted(chosen)

    def learn(self, weights: dict[str, np.ndarray], intercept: np.ndarray) -> None:
        """Takes over the fitted weights; a gain is the most that a term can speak for any notice."""
        self.weights, self.intercept = weights, intercept
        gains = {t: float(w[1:].max() - w[0]) for t, w in weights.items()}
        self.gains = {t: g for t, g in gains.items() if g > 0}

    def passages(self, ws: list[str]) -> list[tuple[int, int]]:
        """Start and end of the passages that can reach the threshold: their gains add up to enough."""
        gain = self.gains.get
        gains = np.fromiter((gain(a, 0.0) + gain(f"{a} {b}", 0.0) for a, b in zip(ws, [*ws[1:], ""])), float, len(ws))
        sums = np.concatenate([[0.0], gains.cumsum()])
        starts = np.arange(0, max(len(ws) - PASSAGE + STEP, 1), STEP)
        ends = np.minimum(starts + PASSAGE, len(ws))
        odds = np.exp(self.intercept[1:] - self.intercept[0]).sum()
        enough = sums[ends] - sums[starts] >= math.log(self.threshold / (1 - self.threshold) / odds)
        return list(zip(starts[enough].tolist(), ends[enough].tolist()))

    def probabilities(self, ws: list[str]) -> np.ndarray:
        known = [self.weights[t] for t in sorted(terms(ws)) if t in self.weights]
        logits = self.intercept + (np.sum(known, axis=0) if known else 0)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def family(self, ws: list[str]) -> tuple[str, float, float] | None:
        """(family, probability, share of the closest notice found), or None for ordinary text.

        A notice is of the family "unknown" if it is not like any notice of the
        likeliest family; its probability is that of being a notice at all.
        """
        p = self.probabilities(ws)
        best, any_notice = int(p.argmax()), float(1 - p[0])
        if best == 0 or any_notice < self.threshold:
            return None

        def likeness(notices: list[Notice]) -> float:
            return max(len(n.words.intersection(ws)) / len(n.words) for n in notices)

        own = likeness(self.notices[FAMILIES[best]])
        if FAMILIES[best] != UNKNOWN and own >= CONFIRMED:
            return FAMILIES[best], float(p[best]), own
        return UNKNOWN, any_notice, likeness([n for ns in self.notices.values() for n in ns])

    def judged(self, ws: list[str]) -> Iterator[tuple[int, tuple[str, float, float]]]:
        """Where each notice of a paragraph begins, and what ``family`` says of it.

        Of overlapping passages that are notices, the likeliest counts. A few words
        beside a notice belong to it.
        """
        taken = []
        for start, end in self.candidates(ws):
            if f := self.family(ws[start:end]):
                taken.append((start, end))
                yield start, f
        for left, right in zip([0, *(end for _, end in taken)], [*(start for start, _ in taken), len(ws)]):
            if right - left < (STEP if taken else 1):
                continue
            free, best, last = ws[left:right], None, 0
            for start, end in self.passages(free):
                if f := self.family(free[start:end]):
                    if best and start >= last:
                        yield best
                        best = None
                    if best is None or f[1] > best[1][1]:
                        first = next((i for i in range(start, end) if free[i] in self.gains), start)
                        best = (left + first, f)
                    last = end
            if best:
                yield best

    def found(self, text: str) -> list[tuple[int, str, float, float]]:
        """(line, family, probability, likeness) of each notice in a text, by the line it begins in.

        Neighbouring lines that are not blank make one paragraph.
        """
        rows, ws, firsts, numbers = [], [], [], []
        for number, line in enumerate([*text.split("\n"), ""], 1):
            if line and not line.isspace():
                firsts.append(len(ws))
                numbers.append(number)
                ws += tokens(line)
                continue
            if ws:
                rows += [(numbers[bisect_right(firsts, start) - 1], *f) for start, f in sorted(self.judged(ws))]
            ws, firsts, numbers = [], [], []
        return rows


def _ordinary_passages(docs: DataFrame) -> list[str]:
    """One passage from each of a bounded number of distinct texts; texts and places are chosen by hash."""
    key = F.xxhash64("text").alias("key")
    chosen = docs.filter("text IS NOT NULL").select(key).distinct().orderBy("key").limit(MAX_ORDINARY_TEXTS)
    texts = docs.select(key, "text").join(F.broadcast(chosen), "key", "left_semi")
    start = F.pmod("key", F.greatest(F.size("ws") - PASSAGE + 1, F.lit(1))).cast("int") + 1
    cut = texts.select("key", words(F.col("text")).alias("ws")).select("key", F.array_join(F.slice("ws", start, PASSAGE), " ").alias("passage"))
    return [r["passage"] for r in cut.distinct().orderBy("key", "passage").collect()]


def fit(docs: DataFrame) -> LicenseModel:
    """Trains on notices, alone and amid prose, and on passages of ``docs`` that are like no notice."""
    rng = random.Random(SEED)
    passages = _ordinary_passages(docs)
    model = LicenseModel(Counter(w for p in passages for w in tokens(p)))
    prose = [p for p in passages if not model.candidates(tokens(p))]

    def amid(notice: str) -> str:
        around = rng.choice(prose).split() if prose and rng.random() < 0.5 else []
        cut = rng.randint(0, len(around))
        return " ".join([*around[:cut][-STEP:], notice, *around[cut:][:STEP]])

    examples = [(FAMILIES.index(f), amid(v)) for f in NOTICES for n in NOTICES[f] for v in _variants(n, rng)]
    examples += [(1, amid(v)) for n in OTHER_NOTICES for v in _variants(n, rng)]
    examples += [(0, v) for n in NOT_NOTICES for v in _variants(n, rng)]
    examples += [(0, p) for p in prose]
    rng.shuffle(examples)
    held_out, training = examples[::4], [e for i, e in enumerate(examples) if i % 4]

    rows = docs.sparkSession.createDataFrame([(float(y), sorted(terms(tokens(t)))) for y, t in training], "label double, terms array<string>")
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", minDF=3.0, binary=True).fit(rows)
    lasso = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100)
    # The rows are few and read in every step, so one task takes them all.
    fitted = lasso.fit(saved(vocabulary.transform(rows).select("features", "label").coalesce(1)))
    matrix = fitted.coefficientMatrix.toArray()
    weights = {t: matrix[:, i].copy() for i, t in enumerate(vocabulary.vocabulary) if matrix[:, i].any()}
    model.learn(weights, fitted.interceptVector.toArray())

    # The lowest threshold from one half on at which few enough of the held-out finds are ordinary text.
    finds = [(float(1 - p[0]), y > 0) for y, p in ((y, model.probabilities(tokens(t))) for y, t in held_out) if p.argmax() != 0]
    right = total = 0
    model.threshold = 0.99 if finds else 0.5
    for p, is_notice in sorted(finds, reverse=True):
        right, total = right + is_notice, total + 1
        if right >= PRECISION * total:
            model.threshold = max(0.5, p)
    return model


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` from 1 in which it begins, ``family``, ``probability``, ``likeness``.

    A notice of none of the known families is of the family "unknown".
    Defined cases: a NULL or empty text has no notices; repeated rows repeat
    their notices; extra columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))

    @F.pandas_udf("array<struct<line:int,family:string,probability:double,likeness:double>>")
    def notices(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = model.value.found
        for batch in texts:
            yield pd.Series([found(t or "") for t in batch], dtype=object)

    found = docs.select("doc_id", notices("text").alias("found"))
    return exploded(found, ["doc_id"], F.col("found"))
