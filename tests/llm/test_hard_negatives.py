"""Hard negatives against a plain search over small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import PackedCandidates, mine_hard_negatives

FIELDS = "vec_id long, embedding array<float>, label int, id string, piece int"


@pytest.mark.parametrize("top,dims", [(1, 1), (300, 64), (300, 700), (1 << 23, 5)])
def test_packed_products_are_exact(top, dims):
    rng = np.random.default_rng(top)
    values, anchors = rng.integers(-top, top + 1, (37, dims)), rng.integers(-top, top + 1, (5, dims))
    packed = PackedCandidates(values, 2 * top)
    assert (packed.scores(anchors, top) == anchors @ values.T).all()
    assert packed.fields > 1 or top > 300


def _expected(rows):
    """The same search, row by row."""
    good = {}
    for key, vector, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2] is None, r[2] or 0)):
        if key is not None and label is not None and vector and all(c is not None and math.isfinite(c) for c in vector):
            good.setdefault(key, ([math.floor(256 * c) for c in vector], label))
    result = []
    for anchor in [k for k in good if k % 4 == 0]:
        x, label = good[anchor]
        scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), k)
                        for k, (y, _) in good.items() if len(x) == len(y))
        near = [(-s, k) for s, k in scores if k != anchor and good[k][1] == label][:5]
        for level, positive in near:
            far = [(-s, k) for s, k in scores if good[k][1] != label and 30 * level <= -100 * s <= 90 * level][:10]
            result += [(anchor, positive, i, k, level, s) for i, (s, k) in enumerate(far, 1)]
    return sorted(result)


def test_negatives_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(150, 6)).round(1).astype(np.float32).tolist()
    rows = [(i, v, i % 3 if i < 140 else 7 + i, "x", i) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0, None, 1), (204, vectors[0], 1, None, 1), (204, vectors[0], 1, None, 1),
             (208, [0.5, 0.5], 1, "x", 0), (209, [0.5, 0.6], 1, "x", 0), (210, [0.25, 0.25], 2, "x", 0),
             (212, None, 1, "x", 1), (216, [1.0, None] * 3, 1, "x", 1), (220, [float("inf")] * 6, 1, "x", 1),
             (224, vectors[1], None, "x", 1), (228, [], 1, "x", 1), (None, vectors[2], 1, "x", 1)]
    table = spark.createDataFrame(rows, FIELDS)
    got = mine_hard_negatives(table.repartition(7), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], FIELDS), F.col("vec_id") % 4 == 0).collect() == []
