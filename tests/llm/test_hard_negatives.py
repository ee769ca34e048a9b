"""Hard negatives against scoring all pairs in plain Python."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from turncost.llm import hard_negatives


def mined_from_all_pairs(rows, is_anchor, positives=5, negatives=3):
    fit = {}
    for vec_id, label, vector in rows:
        if label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * x) for x in vector]
        fit[vec_id] = min(row, fit.get(vec_id, row))
    found = []
    for anchor, (label, vector) in fit.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in fit.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            suits = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:negatives]
            found += [(anchor, positive, k, i, -minus, -m) for k, (m, i, _) in enumerate(suits, 1)]
    return sorted(found)


def test_summaries_bound_scores_at_every_level():
    draw = np.random.default_rng(2)
    a, b = np.floor(draw.normal(3, 40, (2, 200, 37)))
    exact, width = (a * b).sum(axis=1), hard_negatives.SEGMENT
    (ma, da), (mb, db) = map(hard_negatives.segment_summaries, (a, b))
    reaches = []
    while True:
        middle, reach = width * (ma * mb).sum(axis=1), (da * db).sum(axis=1)
        assert (np.abs(exact - middle) <= reach + 1e-6).all()
        reaches.append(reach.mean())
        if ma.shape[1] == 1:
            break
        (ma, da), (mb, db), width = hard_negatives.merged(ma, da, width), hard_negatives.merged(mb, db, width), width * 4
    assert len(reaches) == 4 and reaches == sorted(reaches)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    draw = random.Random(6)
    centres = [[draw.gauss(0, 1) for _ in range(9)] for _ in range(4)]
    rows = []
    for vec_id in range(260):
        label = draw.randrange(4)
        rows.append((vec_id, label, [c / 4 + draw.gauss(0, 0.1) for c in centres[label if vec_id % 5 else 0]]))
    rows += [(1000 + k, k % 2, rows[0][2]) for k in range(30)]  # Copies, whose scores are equal.
    rows += [(2000, None, [1.0]), (2001, 1, None), (2002, 1, [1.0, None]), (2003, 1, [math.nan]), (2004, 1, [math.inf, 1.0]),
             (2010, 1, []), (2020, 1, [1.0]), (2030, 2, [0.0] * 20), (2040, 3, [-1.0] * 12), (2050, 9, [0.5] * 9),
             (10, 3, [0.5] * 9), (10, 3, [0.5] * 9), (20, -1, [9.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, id string")
    exact = [(r["vec_id"], r["label"], r["embedding"]) for r in vectors.collect()]
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 20 * 60)  # Five blocks of rows.
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == mined_from_all_pairs(exact, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(vectors.filter("false"), F.col("vec_id") > 0).count() == 0
