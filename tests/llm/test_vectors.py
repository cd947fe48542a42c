"""Exact vector search against a comparison with all vectors."""

from __future__ import annotations

import numpy as np

from sightline.llm.vectors import nearest


def test_search_matches_comparison_with_all(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(rng.integers(-4, 5, (300, 6)).astype(float).tolist())}
    odd = [(None, [1.0] * 6), (900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, []),
           (904, [float("inf")] * 6), (905, [2.0, 1.0]), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 10 = 0 or vec_id = 905"), k=5, shard_vectors=64)
    expected = []
    for q in range(0, 300, 10):
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert nearest(table.limit(0), table, k=5).count() == 0
