"""Hard negatives against a search through all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import hard_negatives
from lakeforge.llm.hard_negatives import BoxTree, mine_hard_negatives

ROWS = "vec_id long, embedding array<double>, label string, id string, v int"


def _plain(rows, every, k=5, negatives=3, window=(50, 95), scale=256):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(scale * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:k]:
            fits = [j for j in order if labels[j] != labels[a] and window[0] * scores[p] <= 100 * scores[j] <= window[1] * scores[p]]
            out |= {(ids[a], ids[p], n, ids[j], scores[p], scores[j]) for n, j in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_match_a_full_search(spark, monkeypatch, small):
    if small:  # many shards, blocks and levels
        for name, size in {"SHARD": 90, "QUERIES": 7, "LEAF": 4, "FAN": 3}.items():
            monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(5, 6))
    rows = [(k, np.round(centres[k % 5] + draw.normal(size=6), 1 if k % 2 else 3).tolist(), "abcde"[k % 5 if k % 3 else 0], "x", 1) for k in range(400)]
    rows += [(1000 + k, rows[k][1], rows[k][2], None, None) for k in range(40)]  # ties
    want = _plain(rows, 10)
    odd = [(2000, None, "a", "", 0), (2010, [], "a", "", 0), (2020, [1.0, None] * 3, "a", "", 0), (2030, [float("nan")] * 6, "a", "", 0),
           (2040, [float("inf")] * 6, "b", "", 0), (2050, rows[0][1], None, "", 0), (None, rows[0][1], "a", "", 0), (2060, [1.0], "a", "", 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd + rows[:30], ROWS), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_large_components_are_exact(spark):
    rows = [(0, [1e9, 3.0], "a", "", 0), (1, [1e9, 5.0], "a", "", 0), (2, [6e8, 1.0], "b", "", 0), (3, [1e300, 1.0], "b", "", 0)]
    (found,) = mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0, scale=1).collect()
    assert tuple(found) == (0, 1, 1, 2, 10**18 + 15, 6 * 10**17 + 3)


def test_table_without_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).isEmpty()


def test_boxes_hold_their_rows():
    draw = np.random.default_rng(2)
    tree = BoxTree(np.arange(3000), draw.integers(0, 4, 3000), draw.normal(size=(3000, 8)))
    assert sorted(i for ids, _, _ in tree.leaves for i in ids) == list(range(3000))
    for low, high, (_, _, vectors) in zip(tree.low, tree.high, tree.leaves):
        assert (vectors >= low).all() and (vectors <= high).all()
    for node, children in enumerate(tree.children):
        assert all((tree.low[node] <= tree.low[c]).all() and (tree.high[node] >= tree.high[c]).all() for c in children)
