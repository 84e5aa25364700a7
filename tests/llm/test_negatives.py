"""Hard negatives against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import negatives
from spendlens.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float))
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = (vectors @ vectors[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            found += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:10])]
    return sorted(found)


def mined(spark, rows) -> list[tuple]:
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "score", "block", "rank")})
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.3, 3.0])  # from copies only to vectors without any groups
def test_all_hard_negatives_are_found(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "TREE_ROWS", 400)
    monkeypatch.setattr(negatives, "TASK_ANCHORS", 50)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(6, 8))
    vectors = centres[pick.integers(0, 6, 1200)] + spread * pick.normal(size=(1200, 8))
    vectors[::3] *= pick.uniform(0, 2, (400, 1))  # lengths differ too
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, pick.integers(0, 4, 1200), strict=True))]
    assert mined(spark, rows) == by_hand(rows)


def test_unusable_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (3, [0.0, 0.0], 2)]
    odd = [(4, None, 1), (5, [1.0, None], 1), (6, [float("nan"), 1.0], 2), (7, [0.5, float("inf")], 2), (8, [0.5, 0.1], None), (9, [0.5], 2), (10, [], 1)]
    assert mined(spark, rows + odd) == by_hand(rows) != []
    assert mined(spark, odd[:3]) == mined(spark, []) == []


def test_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
