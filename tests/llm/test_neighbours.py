"""The hash forest against all inner products."""

import numpy as np

from brandlens.llm.neighbours import nearest


def test_recall_ties_and_odd_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32) * np.linspace(0.5, 2, 3000, dtype=np.float32)[:, None]
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 20 = 0"), block_rows=1000).collect()
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(3000), -scores))[:20].tolist())
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert np.allclose([s for _, _, s in own], scores[[i for _, i, _ in own]])
        hits += len(best & {i for _, i, _ in own})
    assert hits >= 0.9 * 20 * 150 and len(found) == 20 * 150
    assert nearest(table.limit(0), table.limit(0)).count() == 0
