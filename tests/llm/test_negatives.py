"""Hard negatives against a brute-force version; vectors and labels are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score double"  # the last two clash with names used inside


def brute_force(rows, anchors, positives=5, count=5, low=80, high=100):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for anchor in sorted(a for a in anchors if a in rows):
        label, own = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for p, positive in [x for x in scored if rows[x[1]][0] == label][:positives]:
            fits = [(n, i) for n, i in scored if rows[i][0] != label and low * -p <= 100 * -n <= high * -p][:count]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits, 1)]
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 6))
    rows = [(k, (centres[k % 4] + rng.normal(size=6) * 0.3).round(1).tolist(), int(rng.integers(0, 3))) for k in range(400)]
    rows += [(1000 + k, rows[0][1], k % 3) for k in range(60)]  # many copies, so many equal scores
    rows += [(2000, [0.0] * 6, 1), (2010, (-centres[0]).tolist(), 9)]  # scores of 0, and a label of its own
    odd = [(3000, None, 1), (3010, [1.0, None, 0, 0, 0, 0], 1), (3020, [math.nan] * 6, 1), (3030, [math.inf] * 6, 1), (3040, [1.0] * 6, None),
           (3050, [1.0], 1), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], label, "x", 0.0) for i, v, label in rows + odd + rows[:3]], SCHEMA)
    anchors = [i for i, _, _ in rows if i % 10 == 0]
    for settings in ({}, {"positives": 3, "count": 2, "low": 50, "high": 90}):
        renamed = {"negatives" if k == "count" else k: v for k, v in settings.items()}
        got = negatives.hard_negatives(df.repartition(4), F.col("vec_id") % 10 == 0, **renamed)
        assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows, anchors, **settings))


def test_products_are_exact_or_saturate():
    large = np.array([[2.0**40, 1.0], [-(2.0**40), 3.0]])
    assert negatives.products(large, large).tolist() == [[2**63 - 1, -(2**63) + 1], [-(2**63) + 1, 2**63 - 1]]
    assert negatives.products(np.array([[2.0**30, 1.0]]), np.array([[2.0**30, 1.0]])).tolist() == [[2**60 + 1]]


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, "", 0.0)], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0
    assert negatives.hard_negatives(alone, F.lit(False)).count() == 0
