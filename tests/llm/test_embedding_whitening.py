"""Whitened embeddings against an eigendecomposition of the whole covariance."""

import math

import numpy as np
from citydesk.llm import embedding_whitening
from citydesk.llm.embedding_whitening import Spectrum

SCHEMA = "vec_id long, embedding array<float>, n long, vector string"


def test_spectrum_of_updates_matches_all_rows():
    rng = np.random.default_rng(3)
    flat = np.floor(rng.normal(size=(400, 12)) * 6)
    flat[:, 3], flat[:, 7] = flat[:, 2], 0  # equal and constant dimensions
    for rows in (rng.normal(size=(500, 20)) * rng.uniform(0.01, 50, 20), flat, np.repeat(flat[:3], 50, axis=0), flat[:1]):
        parts = [Spectrum(rows.shape[1]) for _ in range(3)]
        for i, block in enumerate(np.array_split(rows, 7)):
            if len(block):
                parts[i % 3].add_rows(block)
        first, *others = parts
        for other in others:
            if other.n:
                first.add_spectrum(other)
        centred = rows - rows.mean(axis=0)
        scatter = centred.T @ centred
        size = max(np.abs(scatter).max(), 1)
        assert first.n == len(rows)
        assert np.abs((first.vectors * first.values) @ first.vectors.T - scatter).max() < 1e-12 * size
        assert np.abs(first.vectors.T @ first.vectors - np.eye(rows.shape[1])).max() < 1e-12


def test_whitening_matches_the_whole_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 8)) * [3, 2, 1, 0.5, 0.4, 0.3, 0.2, 0]).astype(np.float32)
    vectors[:200] = vectors[0]  # one common vector
    good = [(i // 2, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, vectors[5].tolist()), (9001, None), (9002, []), (9003, [1.0, 2.0]), (9004, [math.nan] * 8), (9005, [math.inf] * 8), (9006, [None] * 8), (9007, [1e30] * 8)]
    table = spark.createDataFrame([(*row, 1, "clash") for row in good + odd], SCHEMA).repartition(5)
    got = embedding_whitening.whiten(table).collect()
    kept = good + odd[:1]
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in kept)

    x = np.floor(64 * np.array([v for _, v in kept], dtype=np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = {str(i): ((n * row - sums) ** 2).sum() for (i, _), row in zip(kept, x, strict=True)}
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:7], axes[:, ::-1][:, :7]  # the last dimension is constant
    want = centred @ axes / np.sqrt(values)
    by_text = {(str(r.vec_id), r.deviation): np.array(r.whitened) for r in got}
    for (i, _), row, w in zip(kept, x, want, strict=True):
        found = by_text[str(i), int(((n * row - sums) ** 2).sum())]
        assert np.allclose(np.abs(found), np.abs(w), atol=1e-9)
    assert set(deviation) == {str(r.vec_id) for r in got}
    assert np.allclose(got[0].explained, values / np.trace(centred.T @ centred / n), rtol=1e-10)
    whitened = np.array([r.whitened for r in got])
    assert np.abs(whitened.T @ whitened / n - np.eye(7)).max() < 1e-10
    assert got[0].identity_error < 1e-10


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 1, ""), (2, [0.5, 1.0], 1, "")], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in embedding_whitening.whiten(table).collect()] == [(2, 0, [])] * 2
    assert embedding_whitening.whiten(table.limit(0)).count() == 0
    assert embedding_whitening.whiten(table.select("vec_id", embedding_whitening.F.lit(None).cast("array<float>").alias("embedding"))).count() == 0
