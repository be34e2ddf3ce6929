"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import negatives

VECTORS = "vec_id bigint, embedding array<float>, label int, pack string, vector int"


def compare_all(rows, low, high, positives, count):
    """Negatives of the rows whose id is divisible by 5, from all scores."""
    rows = [(n, [math.floor(256 * float(np.float32(x))) for x in v], label) for n, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), n, other) for n, v, other in rows
                        if len(v) == len(a) and n != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            out += [(anchor, positive, k, n, -score, -s) for k, (s, n, _) in enumerate(near[:count], 1)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 7)
    monkeypatch.setattr(negatives, "PACK_ROWS", 11)
    monkeypatch.setattr(negatives, "SLICE", 5)
    pick = random.Random(8)
    center = [[pick.gauss(0, .4) for _ in range(6)] for _ in range(3)]
    rows = [(n, [c + pick.gauss(0, .2) for c in pick.choice(center)], pick.randrange(3)) for n in range(200)]
    rows += [(200 + n, rows[0][1], n % 2) for n in range(40)]  # equal vectors
    rows += [(300, None, 1), (301, [1.0] * 6, None), (305, [math.nan] * 6, 1), (310, [None] * 6, 1),
             (315, [math.inf] * 6, 1), (320, [], 1), (325, [], 2), (330, [1.0, 2.0], 1), (331, [2.0, 2.0], 1),
             (332, [1.0, 1.0], 0), (335, [3e4] * 6, 0), (336, [1e4] * 6, 0), (337, [8e3] * 6, 1)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], VECTORS).repartition(3)
    found = negatives.mine_negatives(table, F.col("vec_id") % 5 == 0, 3, 4, 20, 95)
    want = compare_all(rows, 20, 95, 3, 4)
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert not negatives.mine_negatives(empty, F.col("vec_id") % 5 == 0).collect()
    one = spark.createDataFrame([(1, [1.0], 1, "x", 1)], VECTORS)
    assert not negatives.mine_negatives(one, F.col("vec_id") % 5 == 0).collect()


def test_the_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = negatives.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_zone_maps_rule_out_blocks():
    vectors = np.array([[4, -2]], np.int64)
    row = {"pack": 0, "ids": np.array([0]).tobytes(), "labels": np.array([1]).tobytes(),
           "vectors": vectors.tobytes(), "positives": [{"anchor_id": 0, "vec_id": 9, "score": 100}]}
    pack = negatives.Pack(row, 3, 30, 90)
    bounds = lambda low, high: len(pack.reading(2, np.array(low), np.array(high)))
    assert not bounds([0, 0], [7, 5])        # scores up to 28
    assert bounds([0, 0], [8, 5])            # up to 32
    assert not bounds([23, 0], [30, 0])      # from 92
    assert not len(pack.reading(1, np.array([0, 0]), np.array([8, 5])))
