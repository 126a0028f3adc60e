"""Near-duplicate embeddings: every vector's links at a cosine of ``SIMILAR`` or more.

Cross-polytope hashing rotates a vector at random and takes the axis that it
comes closest to. Rotations are three rounds of sign flips and a fast Hadamard
transform. A bucket key joins the axes of several rotations, so many that
unrelated vectors rarely meet. Each vector enters, in every hash table, the bucket
of its nearest axes and those in which one axis is the runner-up (multiprobe);
with ``tables_for`` tables over 99% of the pairs at the limit share a bucket.

Buckets are compared inside tasks, and no pair leaves them: a task returns how
many links each vector has and a spanning forest of the links. A pair that
meets in several buckets counts in the first only. A bucket with more than
``BLOCK`` vectors is cut into blocks, and each two blocks meet in a task of
their own. Equal vectors are compared once and counted by their number.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.near_duplicates import components

SIMILAR = 0.9
BLOCK = 1_000
SEED = 7
#: Bucket entries that one task compares, on average.
TASK_ENTRIES = 20_000


def rotations_for(vectors: int, width: int) -> int:
    """Rotations per key that give at least eight times as many buckets as there are vectors."""
    return max(1, math.ceil(math.log(8 * max(vectors, 1)) / math.log(2 * width)))


def tables_for(rotations: int) -> int:
    """Hash tables that bring together over 99% of the pairs at the limit (measured for 1 to 5 rotations)."""
    return rotations**2 + 3


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / math.sqrt(width)


def _units(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """The vectors at length one, in double precision, filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[: len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, rotations: int) -> np.ndarray:
    """For each vector and table, the key of its own bucket and those one runner-up away."""
    width = units.shape[1]
    signs = np.random.default_rng(SEED)
    tables = []
    for table in range(tables_for(rotations)):
        best, second = [], []
        for _ in range(rotations):
            turned = units
            for _ in range(3):
                turned = _hadamard(turned * signs.choice([-1.0, 1.0], width))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axis = 2 * near + (np.take_along_axis(turned, near, 1) < 0)
            best.append(axis[:, 0])
            second.append(axis[:, 1])
        scale = [(2 * width) ** i for i in range(rotations)]
        own = table * (2 * width) ** rotations + sum(a * s for a, s in zip(best, scale, strict=True))
        probes = [own + (b - a) * s for a, b, s in zip(best, second, scale, strict=True)]
        tables.append(np.stack([own, *probes], axis=1))
    return np.stack(tables, axis=1)


def _width(length: int) -> int:
    return max(2, 1 << (length - 1).bit_length())


def _keys_of(rotations: dict[int, int]) -> Column:
    """The bucket keys of ``vector``, table by table; ``rotations`` gives their number per length."""

    @F.pandas_udf("array<long>")
    def of(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for length, group in vectors.groupby(vectors.map(len)):
            keys = bucket_keys(_units(list(group), _width(length)), rotations[length])
            out[group.index] = pd.Series(list(keys.reshape(len(group), -1)), index=group.index)
        return out

    return of("vector")


def _first_shared(a: np.ndarray, b: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether ``key`` is the first bucket that the vectors behind ``a`` and ``b`` share."""
    first, open_ = np.zeros(len(key), dtype=bool), np.arange(len(key))
    for table in range(a.shape[1]):
        ours, theirs = a[open_, table], b[open_, table]
        both = (ours[:, :, None] == theirs[:, None, :]).any(axis=2)
        least = np.where(both, ours, np.iinfo(np.int64).max).min(axis=1)
        met = both.any(axis=1)
        first[open_[met]] = least[met] == key[open_[met]]
        open_ = open_[~met]
    return first


class _Forest:
    """Joins rows into trees and keeps the links that did it."""

    def __init__(self, size: int):
        self.root, self.links = np.arange(size), []

    def _top(self, i: int) -> int:
        while self.root[i] != i:
            i = self.root[i]
        return i

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        new = self.root[a] != self.root[b]
        if not new.any():
            return
        for i, j in zip(a[new].tolist(), b[new].tolist(), strict=True):
            x, y = self._top(i), self._top(j)
            if x != y:
                self.root[max(x, y)] = min(x, y)
                self.links.append((i, j))
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]


def _compare(similar: float, probes: dict[int, int]):
    """A function that finds the links within the cells (bucket and two blocks) of a frame."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key", "low", "high"], ignore_index=True)
        parts = []
        for length, group in rows.groupby("length"):
            group = group.reset_index(drop=True)
            units = _units(list(group["vector"]), length)
            keys = np.stack(group["keys"].to_list()).reshape(len(group), -1, probes[length])
            cell = group.groupby(["key", "low", "high"]).ngroup().to_numpy()
            key, block, copies, node = (group[c].to_numpy() for c in ("key", "block", "copies", "node"))
            whole = (group["low"] == group["high"]).to_numpy()
            links, forest = np.zeros(len(group), dtype=np.int64), _Forest(len(group))
            a = np.arange(len(group))
            for step in count(1):
                a = a[a + step < len(group)]
                a = a[cell[a] == cell[a + step]]
                if not len(a):
                    break
                i = a[whole[a] | (block[a] != block[a + step])]
                i = i[np.einsum("ij,ij->i", units[i], units[i + step]) >= similar]
                i = i[_first_shared(keys[i], keys[i + step], key[i])]
                links[i] += copies[i + step]
                links[i + step] += copies[i]
                forest.add(i, i + step)
            parts.append(pd.DataFrame({"a": node, "b": None, "links": links})[links > 0])
            tree = np.array(forest.links, dtype=np.int64).reshape(-1, 2)
            parts.append(pd.DataFrame({"a": node[tree[:, 0]], "b": node[tree[:, 1]], "links": 0}))
        return pd.concat(parts, ignore_index=True).astype({"b": "Int64"})

    return found


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and one that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(embeddings: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found at a cosine of ``similar`` or more,
    ``component_id`` is the least id reachable over links, and ``kept`` marks the
    row that has it.

    Defined cases: vectors that are NULL, empty, all zero or hold a NULL or
    non-finite component link with nothing and form a component of their own;
    so do vectors of different lengths. Repeated rows link with each other. A
    component without any id has a NULL ``component_id`` and is kept. Other
    columns are ignored.
    """
    vector = F.col("embedding")
    # Two hashes, so that different vectors can't be taken for copies.
    copy = F.when(_usable(vector), F.struct(F.xxhash64(vector).alias("x"), F.xxhash64(F.lit(1), vector).alias("y")))
    rows = embeddings.select("vec_id", copy.alias("copy"), vector.alias("vector"))
    distinct = rows.filter(F.col("copy").isNotNull()).groupBy("copy")
    nodes = distinct.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()).withColumn("length", F.size("vector")))

    sizes = {r.length: r["count"] for r in nodes.groupBy("length").count().collect()}
    rotations = {length: rotations_for(n, _width(length)) for length, n in sizes.items()}
    probes = {length: n + 1 for length, n in rotations.items()}
    keyed = saved(nodes.select("node", "length", "vector", "copies", _keys_of(rotations).alias("keys")))
    index = keyed.select("node", "length", F.explode("keys").alias("key"))
    shared = saved(index.groupBy("length", "key").agg(F.count("*").alias("members")).filter("members > 1"))
    blocks = F.ceil(F.col("members") / BLOCK)
    entries = shared.agg(F.sum(F.col("members") * blocks)).first()[0] or 0

    block = F.pmod(F.xxhash64("node"), "blocks")
    cells = index.join(shared, ["length", "key"]).withColumn("blocks", blocks).withColumn("block", block)
    cells = cells.select("node", "key", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("node", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tasks = F.pmod(F.xxhash64("key", "low", "high"), F.lit(entries // TASK_ENTRIES + 1))
    compared = cells.join(keyed, "node").groupBy(tasks.alias("task"))
    found = saved(compared.applyInPandas(_compare(similar, probes), "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = components(found.filter("b IS NOT NULL").select("a", "b"))
    placed = nodes.drop("vector").join(links, "node", "left").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    leaders = placed.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    own = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    placed = placed.join(leaders, "root").select("copy", own.alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("vector").join(placed, "copy", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
