"""Short codes for embeddings: each of ``PARTS`` parts of a vector becomes the index of a codebook entry.

The codebooks are fitted to all vectors by alternating assignment and averages, in
whole numbers, so that every run gives the same codes.

The parts of each position are sorted along a Hilbert curve and stored in flat
blocks with their bounding box and sum; neighbours on the curve are close, so
boxes are tight. In each round the distances from a box to the codebook entries
leave a shortlist of entries that can be nearest to a part in the block. With one
entry left, the block's sum stands for all its parts; otherwise a small integer
kernel compares the parts with the shortlist only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Whole steps per unit of a component.
SCALE = 4_096
#: Largest component; squared distances then stay within 64 bits.
LIMIT = 1 << 15
BLOCK = 256
#: Leading components of a part that place it on the curve.
CURVE_WIDTH = 12
BLOCKS = "position int, size int, low array<int>, high array<int>, total array<long>, points binary, nodes binary"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of points with components of ``bits`` bits."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    # From the coarsest bit on, turn and mirror the finer bits as the curve does in that cell.
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ swapped ^ np.where(mirrored, low, 0)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), dtype=np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis ^ flips) >> bit & 1)
    return index


def _placed(least: int, most: int):
    """A function that cuts vectors into parts, each with its place on the curve of its position."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            parts = np.stack(rows["steps"].to_list()).astype(np.int32).reshape(len(rows), PARTS, -1)
            axes = min(parts.shape[2], CURVE_WIDTH)
            bits = min(62 // axes, 16)
            cells = (parts[:, :, :axes].astype(np.int64) - least) * ((1 << bits) - 1) // max(most - least, 1)
            for position in range(PARTS):
                yield pd.DataFrame(
                    {
                        "position": position,
                        "curve": hilbert_index(cells[:, position], bits),
                        "node": rows["node"],
                        "point": [p.tobytes() for p in parts[:, position]],
                    }
                )

    return cut


def _blocked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring parts of one position, packed into blocks."""
    for rows in batches:
        blocks = []
        for position, group in rows.groupby("position"):
            for start in range(0, len(group), BLOCK):
                block = group.iloc[start : start + BLOCK]
                data = b"".join(block["point"])
                points = np.frombuffer(data, dtype=np.int32).reshape(len(block), -1)
                box = points.min(axis=0), points.max(axis=0), points.sum(axis=0, dtype=np.int64)
                blocks.append((position, len(block), *box, data, block["node"].to_numpy(np.int64).tobytes()))
        yield pd.DataFrame(blocks, columns=[c.split()[0] for c in BLOCKS.split(", ")])


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it (ties included)."""
    below, above = low[:, None, :] - entries, entries - high[:, None, :]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _shortlisted(rows: pd.DataFrame, books: np.ndarray) -> Iterator[tuple]:
    """Each block with the codebook of its position and the shortlist of entries."""
    for position, group in rows.groupby("position"):
        entries = books[position]
        low, high = (np.stack(group[c].to_list()).astype(np.int64) for c in ("low", "high"))
        for block, short in zip(group.itertuples(), shortlists(low, high, entries), strict=True):
            yield block, entries, np.flatnonzero(short)


def _points(block) -> np.ndarray:
    return np.frombuffer(block.points, dtype=np.int32).reshape(block.size, -1).astype(np.int64)


def _summed(books: np.ndarray):
    """A function that sums the parts nearest to each entry."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for rows in batches:
            for block, entries, chosen in _shortlisted(rows, books):
                if len(chosen) == 1:
                    total[block.position, chosen[0]] += block.total
                    n[block.position, chosen[0]] += block.size
                else:
                    points = _points(block)
                    best = chosen[_distances(points, entries[chosen]).argmin(axis=1)]
                    np.add.at(total[block.position], best, points)
                    n[block.position] += np.bincount(best, minlength=len(entries))
        position, entry = np.nonzero(n)
        yield pd.DataFrame({"position": position, "entry": entry, "n": n[position, entry], "total": list(total[position, entry])})

    return summed


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - entries) ** 2).sum(axis=2)


def _coded(books: np.ndarray):
    """A function that gives each part its entry and squared distance."""

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, entries, chosen in _shortlisted(rows, books):
                distances = _distances(_points(block), entries[chosen])
                best = distances.argmin(axis=1)
                yield pd.DataFrame(
                    {
                        "node": np.frombuffer(block.nodes, dtype=np.int64),
                        "digits": chosen[best] << 8 * (PARTS - 1 - block.position),
                        "error": distances[np.arange(len(best)), best],
                    }
                )

    return coded


def fitted_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks (part, entry, component) after ``rounds`` of assignment and averages; unused entries stay."""
    books = books.copy()
    for _ in range(rounds):
        sums = blocks.mapInPandas(_summed(books), "position int, entry int, n long, total array<long>")
        sums = sums.select("position", "entry", "n", F.posexplode("total").alias("at", "value"))
        sums = sums.groupBy("position", "entry", "at").agg(F.sum("value").alias("total"), F.sum("n").alias("n"))
        # One row per component of the codebooks, however many vectors there are.
        for r in sums.collect():
            books[r.position, r.entry, r.at] = r.total // r.n
    return books


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def vector_codes(embeddings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``code`` has two hex digits per part, ``error`` is the squared distance between
    the vector and its code in steps of 1 / ``SCALE``, and ``label_error`` sums it over the
    rows of equal label. The codebooks start from the vectors with the least ids.

    Defined cases: vectors that are NULL, empty or hold a NULL or non-finite component are left
    out; with fewer vectors than entries, codebooks are shorter; repeated rows
    each get a row; NULL labels are one label; other columns are ignored. Vectors
    whose lengths differ or aren't a multiple of ``PARTS``, or with components
    beyond ``LIMIT``, raise a ValueError.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = embeddings.filter(_finite(F.col("embedding")) & (F.size("embedding") > 0))
    rows = saved(usable.select("vec_id", "label", steps.alias("steps")).withColumn("node", F.monotonically_increasing_id()))
    size = F.size("steps")
    least, most, shortest, longest, n = rows.agg(
        F.min(F.array_min("steps")), F.max(F.array_max("steps")), F.min(size), F.max(size), F.count("*")
    ).first()
    if n and (shortest != longest or longest % PARTS):
        raise ValueError(f"vectors need one length that is a multiple of {PARTS}, not {shortest} to {longest}")
    if n and max(-least, most) > LIMIT * SCALE:
        raise ValueError(f"components must lie within {LIMIT}")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(ENTRIES).collect()
    books = np.array([r.steps for r in first], dtype=np.int64).reshape(len(first), PARTS, -1 if n else 1).swapaxes(0, 1)

    parts = rows.select("node", "steps").mapInPandas(_placed(least or 0, most or 0), "position int, curve long, node long, point binary")
    # The node keeps equal parts from filling one task.
    along = ["position", "curve", "node"]
    blocks = saved(parts.repartitionByRange(*along).sortWithinPartitions(*along).mapInPandas(_blocked, BLOCKS))
    books = fitted_codebooks(blocks, books, rounds if n else 0)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    coded = blocks.mapInPandas(_coded(books), "node long, digits long, error long")
    coded = coded.groupBy("node").agg(F.sum("digits").alias("digits"), F.sum("error").alias("error"))
    coded = saved(rows.select("node", "vec_id", "label").join(coded, "node"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.lpad(F.hex("digits"), 2 * PARTS, "0")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
