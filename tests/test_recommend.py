"""ALS recommendations: properties that hold whatever the initialisation."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import similarity
from tidewater.operators.recommend import fit_als, recommend_all
from tidewater.plans import recommend_jobs


def test_recommendations_are_model_predictions(spark):
    ratings = spark.createDataFrame(
        [(u, m, float((u * 7 + m * 3) % 5 + 1)) for u in range(1, 30) for m in range(1, 25)
         if (u + m) % 3], "user_id int, movie_id int, rating double")
    model = fit_als(ratings, rank=4, iterations=3, seed=1)
    recs = recommend_all(model, 5)
    rows = recs.collect()
    by_user: dict[int, list] = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(range(1, 30))
    for user_rows in by_user.values():
        user_rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in user_rows] == [1, 2, 3, 4, 5]
        assert len({r["movie_id"] for r in user_rows}) == 5
        scores = [r["score"] for r in user_rows]
        assert scores == sorted(scores, reverse=True)
    predicted = model.transform(recs.select("user_id", "movie_id", "score")).collect()
    for r in predicted:
        assert r["prediction"] == pytest.approx(r["score"], rel=1e-5, abs=1e-5)
    assert recs.where(F.col("score").isNull()).count() == 0


def test_one_users_recommendations_from_saved_factors(spark, sf0001):
    path = recommend_jobs.fit_factors(spark, sf0001)
    every = recommend_jobs.als_recommendations(spark, sf0001, model_path=path)
    user = every.agg(F.min("user_id")).first()[0]
    expected = sorted(every.where(F.col("user_id") == user).collect(), key=lambda r: r["rank"])
    got = sorted(recommend_jobs.recommend_for_user(spark, sf0001, model_path=path).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert [r["score"] for r in got] == pytest.approx([r["score"] for r in expected], rel=1e-5)
    assert {r["movie_id"]: r["title"] for r in got} == {r["movie_id"]: r["title"] for r in expected}
    assert recommend_jobs.recommend_for_user(spark, sf0001, -5, model_path=path).count() == 0


def _similar(rows, k):
    """Every pair of movies, one by one."""
    lines: dict[tuple, list] = {}
    for user, movie, rating in rows:
        lines.setdefault((movie, user), []).append(rating)
    vectors: dict[int, dict] = {}
    for (movie, user), values in lines.items():
        vectors.setdefault(movie, {})[user] = sum(values) / len(values)
    norm = {m: math.sqrt(sum(x * x for x in v.values())) for m, v in vectors.items()}
    found: dict[int, list] = {}
    for a, b in itertools.permutations(vectors, 2):
        dot = sum(x * vectors[b].get(u, 0) for u, x in vectors[a].items())
        if dot and round(dot / norm[a] / norm[b], 6) > 0:
            found.setdefault(a, []).append((-round(dot / norm[a] / norm[b], 6), b))
    return {(a, i): (b, -s) for a, rows in found.items() for i, (s, b) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("tile,piece", [(1024, 10**6), (7, 60)])
def test_similar_items_match_every_pair(spark, monkeypatch, tile, piece):
    monkeypatch.setattr(similarity, "PIECE_RATINGS", piece)
    rng = random.Random(8)
    # One user rated everything; some ratings are repeated or changed.
    rows = [(1, m, float(m % 5 + 1)) for m in range(30)]
    rows += [(rng.randrange(2, 40), int(30 * rng.random() ** 2), float(rng.randrange(6))) for _ in range(300)]
    rows += [*rows[:5], (77, 500, 3.0), (78, 501, 0.0)]
    table = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    got = {(r["item"], r["rank"]): (r["similar_id"], r["similarity"])
           for r in similarity.similar_items(table, 4, tile=tile).collect()}
    expected = _similar(rows, 4)
    assert got.keys() == expected.keys()
    assert [s for _, s in map(got.get, sorted(got))] == pytest.approx([s for _, s in map(expected.get, sorted(got))], abs=2e-6)
    assert sum(got[x][0] != expected[x][0] for x in got) <= 1
    assert similarity.similar_items(table.limit(0)).collect() == []


def test_popular_items_are_shared_out_evenly(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PIECE_RATINGS", 200)
    # The first 20 of 200 items have nearly all ratings.
    rows = [(u, i, 1.0) for u in range(100) for i in range(20)] + [(0, i, 1.0) for i in range(20, 200)]
    means = spark.createDataFrame(rows, "user long, item long, mean double")
    numbered = means.groupBy("item").agg(F.lit(1.0).alias("norm"), (F.first("item") + 1).alias("number"))
    work = similarity._dealt(means, numbered, 11).groupBy("low", "high", "piece").count()
    assert work.agg(F.max("count")).first()[0] <= 3 * 200
