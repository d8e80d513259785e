"""Whitening against exact arithmetic on small invented vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tidewater.llm.whitening import bit_plane_products, whiten

FIELDS = "vec_id long, embedding array<float>, component string"


def test_shared_bits_give_exact_products():
    rng = np.random.default_rng(1)
    for top, rows in ((1, 3), (2, 64), (900, 130), (1 << 40, 70)):
        values = rng.integers(-top, top, (rows, 5))
        exact = values.astype(object)
        assert (bit_plane_products(values) == exact.T @ exact).all()


def test_whitened_components_match_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4)) * 0.2).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate([*good, good[0]])]
    odd = [(90, None, "x"), (91, [1.0, None, 0.0, 0.0], "x"), (92, [float("nan")] * 4, None),
           (93, [float("inf"), 0.0, 0.0, 0.0], "x"), (94, [], "x")]
    table = spark.createDataFrame(rows + odd, FIELDS)
    got = whiten(table.repartition(5), components=3).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    assert {(r.vec_id, r.component) for r in got} == {(i, k) for i in range(n) for k in (1, 2, 3)}
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    covariance = np.array([[float(Fraction(sum(r[i] * r[j] for r in x), n) - Fraction(sums[i] * sums[j], n * n))
                            for j in range(4)] for i in range(4)])
    values, vectors = np.linalg.eigh(covariance)
    for r in got:
        apart = [n * c - s for c, s in zip(x[r.vec_id], sums, strict=True)]
        assert int(r.deviation) == sum(c * c for c in apart)
        expected = np.array(apart) / n @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        assert math.isclose(abs(r.whitened), abs(expected), rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    got = whiten(table).collect()
    assert len(got) == 4 and all(r.whitened is None and r.deviation == 0 for r in got)
    assert whiten(table.limit(0)).collect() == []


def test_columns_of_any_name_stay(spark):
    names = "others string, whitened_ string, i int, vec_id long, embedding array<float>"
    table = spark.createDataFrame([("a", "b", 3, 1, [1.0, 2.0]), (None, None, None, None, [1.0, 4.0])], names)
    first = sorted(whiten(table, components=1).collect(), key=lambda r: r.vec_id is None)[0]
    assert (first.others, first.whitened_, first.i, first.vec_id, first.component) == ("a", "b", 3, 1, 1)
