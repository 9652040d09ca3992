"""The index against every inner product, on vectors made up for the test."""

import math

import numpy as np

from rinkhouse.llm.vector_search import nearest_embeddings


def test_equals_brute_force_with_ties_and_unusable_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(0, 0.3, 12).round(3).tolist() for i in range(900)}
    for i in range(300, 600):
        rows[i] = rows[50]
    rows |= {50: None, 51: [math.nan] * 12, 100: [None] * 12, 101: [math.inf] * 12, 150: [0.5] * 7, 200: []}
    data = [(i, v, 1.0) for i, v in rows.items()]
    spark.createDataFrame(data, "vec_id long, embedding array<float>, radius double").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {}
    for i, v in rows.items():
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = np.pad(np.floor(256 * np.array(v, np.float32).astype(float)), (0, 12 - len(v))).astype(int)
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()} == want


def test_few_or_no_vectors(spark, tmp_path):
    for name, rows, n in (("one", [(0, [1.0])], 0), ("two", [(0, [1.0]), (1, [2.0])], 1), ("none", [], 0)):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert nearest_embeddings(spark, f"{tmp_path}/{name}").count() == n
