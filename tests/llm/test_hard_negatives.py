"""Hard negatives against all pairs, on small made-up vectors."""

import numpy as np
import pytest

from brandlens.llm.hard_negatives import BoxTree, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, id string"


def all_pairs(rows, anchors, positives=5, negatives=10):
    scaled = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in rows}
    found = set()
    for a in anchors:
        label, vector = scaled[a]
        scores = sorted((-int(v @ vector), i, own) for i, (own, v) in scaled.items() if i != a)
        for positive_score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -30 * positive_score <= -100 * s[0] <= -90 * positive_score]
            found |= {(a, positive, n, i, -positive_score, -s) for n, (s, i, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_values", [1 << 20, 600])
@pytest.mark.parametrize("stretch", [1.0, 60_000.0])
def test_negatives_match_all_pairs(spark, block_values, stretch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i % 4), (stretch * np.tanh(centres[i % 6] + rng.normal(scale=0.4, size=8)) * 0.9).tolist()) for i in range(900)]
    rows += [(1000 + i, 1, rows[5][2]) for i in range(30)] + [(2000, 2, [0.0] * 8), (2001, 9, rows[3][2])]
    odd = [(3000, None, rows[0][2]), (None, 1, rows[0][2]), (3001, 1, None), (3002, 1, [float("nan")] * 8), (3003, 1, [float("inf")] * 8), (3004, 1, [None] * 8), (3005, 1, [0.5]), (3006, 1, []), (3007, 1, [1e300] * 8)]
    anchors = [*range(0, 900, 30), 1000, 2000, 2001]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows + odd + rows[:40]], SCHEMA)
    chosen = df.where(df.vec_id.isin(anchors + [3001, 3002]))
    got = hard_negatives(df, chosen, block_values=block_values).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_pairs(rows, anchors)


def test_boxes_outside_the_scores_stay_closed():
    # Two far groups: a search for the best rows near one never touches the other.
    rows = np.concatenate([np.full((500, 4), 100.0), np.full((500, 4), -100.0)]) + np.arange(1000)[:, None] % 7
    tree = BoxTree(rows, np.arange(1000), np.zeros(1000, int), leaf_rows=50)
    tree.rows[tree.ids >= 500] = np.nan
    ((ids, scores),) = tree.search(np.ones(4), -1, 0, True, [(-np.inf, np.inf)], 3)
    assert ids.tolist() == [6, 13, 20] and scores.tolist() == [424.0] * 3


def test_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).count() == 0
