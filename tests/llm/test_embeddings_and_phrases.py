"""Links and codes of embeddings, and collocations, against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import collocations, embedding_duplicates, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of near and exact copies among unrelated vectors, and vectors without a direction."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist(), i % 3) for i in range(150)]
    for i in range(60):
        rows.append((200 + i, (np.array(rows[i % 4][1]) + rng.normal(size=16) * 0.25).tolist(), None))
    rows += [(300 + i, rows[7][1], 1) for i in range(20)] + [rows[7]]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, None), (403, [None] * 16, 1), (404, [1e20] * 16, 2)]
    return spark.createDataFrame(rows, VECTORS).withColumn("copy", F.lit(1)).withColumn("steps", F.lit(2))


def _directions(rows):
    usable = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    units = np.array([r.embedding for r in usable], dtype=float)
    return usable, units / np.linalg.norm(units, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [1_000, 7])
def test_links_match_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rows = vectors.collect()
    usable, units = _directions(rows)
    near = units @ units.T >= 0.9
    links = Counter()
    root = {r.vec_id: r.vec_id for r in rows}
    for i, r in enumerate(usable):
        links[r.vec_id, near[i].sum() - 1] += 1
    for _ in usable:
        for i, j in zip(*np.nonzero(near)):
            a, b = usable[i].vec_id, usable[j].vec_id
            root[a] = root[b] = min(root[a], root[b])
    got = embedding_duplicates.linked_vectors(vectors).collect()
    assert len(got) == len(rows)
    assert Counter((r.vec_id, r.n_links) for r in got if r.vec_id not in {400, 401, 402, 403}) == links
    assert {r.vec_id: r.component_id for r in got} == root
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_hash_tables_meet_over_99_percent_of_pairs_at_the_limit():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 1_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for rotations in (1, 2, 3, 4):
        x, y = (embedding_duplicates.bucket_keys(v, rotations) for v in (a, b))
        assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.99


def _codes(rows, rounds=6):
    """The codes by comparing every part with every entry."""
    steps = np.floor(np.array([r.embedding for r in rows], dtype=float) * 4096).astype(int).reshape(len(rows), 8, -1)
    books = steps[:16].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distances = ((steps[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part in range(8):
            for entry in set(codes[:, part]) if turn < rounds else ():
                mine = steps[codes[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return codes, distances.min(axis=2).sum(axis=1), hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


@pytest.mark.parametrize("n", [1_000, 5])
def test_codes_match_all_distances(vectors, n):
    some = vectors.filter(f"vec_id < 400 AND vec_id < {n}")
    rows = sorted(some.collect(), key=lambda r: (r.vec_id, r.embedding))
    codes, errors, digest = _codes(rows)
    by_label = Counter()
    for r, e in zip(rows, errors):
        by_label[r.label] += int(e)
    want = Counter((r.vec_id, "".join(f"{c:02x}" for c in code), e, by_label[r.label], digest) for r, code, e in zip(rows, codes, errors))
    unusable = vectors.filter("vec_id IN (400, 402, 403)")
    assert Counter(map(tuple, vector_codes.vector_codes(some.union(unusable)).collect())) == want


def test_hilbert_neighbours_are_adjacent():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = vector_codes.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_components_beyond_the_limit_and_odd_lengths_are_refused(vectors):
    for vector in ([1e20] * 16, [1.0] * 12):
        with pytest.raises(ValueError):
            vector_codes.vector_codes(vectors.select("vec_id", "label", F.array(*map(F.lit, vector)).alias("embedding")))


def _collocations(rows, threshold, top):
    """Collocations from exact counts of every phrase."""
    counts = defaultdict(Counter)
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            ws = re.findall(r"[^\x20\x09]+", piece)
            counts[r.lang or "und"].update(tuple(ws[i : i + k]) for k in range(1, 6) for i in range(len(ws) - k + 1))
    out = []
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        frequent = {p: v for p, v in c.items() if len(p) > 1 and v >= threshold}
        longer = Counter()
        for p, v in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], v)
        found = []
        for p, a in frequent.items():
            if longer[p] < a:
                cuts = [(c[p[:k]], c[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_match_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PIECE_BYTES", 50)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 300)
    rng = np.random.default_rng(5)
    common = ["New York", "the end of the line", "é x ünï", "a a a a", "x:y, z\tq", "  odd\u0085word"]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.integers(60)}" for _ in range(60)) for _ in range(80)]
    rows = [(t, [None, "en", "de", "und"][i % 4]) for i, t in enumerate(texts)] + [(None, "en"), ("", None), (" .,! ", "fr"), (texts[0], None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(5)
    for top in (2_000, 6):
        got = sorted(map(tuple, collocations.collocations(docs, 9, top).collect()))
        assert got == _collocations(docs.collect(), 9, top) and got


def test_merged_summaries_lose_less_than_the_threshold():
    rng = np.random.default_rng(2)
    summaries = [np.unique(np.minimum(rng.zipf(1.3, 3_000), 1 << 30).astype(np.uint32), return_counts=True) for _ in range(12)]
    true = Counter()
    for keys, n in summaries:
        true.update(dict(zip(keys.tolist(), n.tolist())))
    keys, counts, lost = collocations.merged_summaries(summaries, 40)
    held = dict(zip(keys.tolist(), counts.tolist()))
    assert 0 < lost < 40 and len(held) < len(true)
    assert all(held.get(k, 0) <= n <= held.get(k, 0) + lost for k, n in true.items())


def test_empty_tables_give_no_rows(vectors, spark):
    none = vectors.filter("false")
    assert embedding_duplicates.linked_vectors(none).count() == 0
    assert vector_codes.vector_codes(none).count() == 0
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
