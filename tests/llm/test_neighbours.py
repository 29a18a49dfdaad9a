"""Nearest neighbours against an exact search."""

from __future__ import annotations

import numpy as np

from notaspark.llm import neighbours as B

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(B, "SHARD_ROWS", 1500)
    monkeypatch.setattr(B, "QUERY_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    table = (centres[rng.integers(0, 40, 4000)] + 0.7 * rng.normal(size=(4000, 24))).astype(np.float32)
    table[77] = table[50]
    odd = [(10_000, None), (10_050, [0.0] * 24), (10_100, [None] * 24), (10_150, [float("nan")] * 24),
           (10_200, [1.0]), (None, table[0].tolist()), (50, table[50].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + odd
    got = B.nearest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    exact = table.astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for query in range(0, 4000, 50):
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        scores = exact @ exact[query]
        assert np.allclose([r.score for r in found], scores[[r.vec_id for r in found]], atol=1e-12)
        scores[query] = -2
        hits += len({r.vec_id for r in found} & set(np.argsort(-scores)[:5].tolist()))
    assert len(got) == 400 and hits >= 0.9 * 400


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [-1.0, 0.0])]
    got = B.nearest(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3)]
    assert B.nearest(spark.createDataFrame([], SCHEMA)).count() == 0
