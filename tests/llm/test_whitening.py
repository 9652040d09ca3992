"""Whitening against a dense eigendecomposition, on vectors made up for the test."""

import math

import numpy as np

from rinkhouse.llm.whitening import MERGED, Spectrum, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n double, place int"


def fixed(rows, width):
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = np.floor(64 * np.pad(np.array(v, np.float32).astype(float), (0, width - len(v)))).astype(np.int64) + 1_000_000
    return whole


def check(spark, folder, rows, width, components=32, parts=3):
    frame = spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows], SCHEMA)
    frame.repartition(parts).write.parquet(f"{folder}/embeddings.parquet")
    got = whitened_embeddings(spark, str(folder), components).collect()
    whole = fixed(rows, width)
    kept = min(components, width)
    assert len(got) == len(whole) * kept
    x = np.array(list(whole.values()))
    n, total = len(x), x.sum(0)
    apart = dict(zip(whole, (n * x - total), strict=True))
    variance = np.linalg.eigvalsh(np.cov((x - total / n).T, bias=True).reshape(width, width))[::-1]
    result = {k: np.zeros((n, 1)) for k in range(1, kept + 1)}
    place = {i: k for k, i in enumerate(whole)}
    for r in got:
        assert r.n == n and r.deviation == int((apart[r.vec_id] ** 2).sum())
        if r.whitened is not None:
            result[r.component][place[r.vec_id]] = r.whitened
            assert abs(r.explained - variance[r.component - 1] / variance.sum()) < 1e-9
    assert max(r.identity_error for r in got) < 1e-9
    y = np.hstack([result[k] for k in sorted(result)])
    filled = y.any(0)
    assert np.abs((y.T @ y / n - np.eye(kept))[np.ix_(filled, filled)]).max(initial=0) < 1e-8
    assert filled.sum() == min(kept, (variance > variance[0] * 1e-12).sum())
    # Undoing the scale gives back the leading part of the vectors.
    covariance = np.cov((x - total / n).T, bias=True).reshape(width, width)
    axes = (x - total / n).T @ y / n / np.sqrt(np.where(filled, variance[:kept], 1))
    assert np.abs(covariance @ axes - axes * variance[:kept]).max(initial=0) < 1e-8 * variance[0]


def test_equals_a_dense_decomposition(spark, tmp_path):
    rng = np.random.default_rng(1)
    scale = rng.uniform(0.05, 2, 12)
    rows = [(i, (rng.normal(0, 1, 12) * scale).round(3).tolist()) for i in range(3000)]
    rows[500:1500] = [(i, rows[0][1]) for i in range(500, 1500)]
    rows[2000:2006] = [(2000, None), (2001, [math.nan] * 12), (2002, [None] * 12), (2003, [-math.inf] * 12), (2004, [0.5] * 7), (2005, [])]
    check(spark, tmp_path, rows, 12, components=5, parts=MERGED + 3)


def test_equal_variances_and_directions_without_variance(spark, tmp_path):
    corners = [(i, [float(i & 1), float(i >> 1 & 1), float(i >> 2 & 1), 3.0, 1.0 * (i & 1)]) for i in range(64)]
    check(spark, tmp_path, corners, 5)


def test_one_vector_has_no_variance(spark, tmp_path):
    spark.createDataFrame([(1, [1.0, 2.0], 1.0, 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert [(r.component, r.deviation, r.whitened) for r in got] == [(1, 0, None), (2, 0, None)]


def test_no_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("odd", [(1, None, 1.0, 1)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(5)
    rows = np.vstack((np.ones((30, 8)), rng.integers(-5, 5, (50, 8)), np.eye(8), 1e6 * np.eye(8)[:2])).astype(np.int64)
    spectrum, seen = Spectrum.empty(8), 0
    for size in (1, 3, 30, 40, 16):
        spectrum.add_block(rows[seen : seen + size])
        seen += size
        centred = rows[:seen] - rows[:seen].mean(0)
        scatter, found = centred.T @ centred, spectrum.vectors * spectrum.values @ spectrum.vectors.T
        assert np.abs(found - scatter).max() <= 1e-11 * max(np.abs(scatter).max(), 1)
        assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(8)).max() < 1e-12
