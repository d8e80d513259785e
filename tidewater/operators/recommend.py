"""Explicit-feedback matrix factorisation (ALS) and top-k recommendations.

ALS alternates distributed least-squares solves over user and item blocks;
the lineage of the iterations is cut by checkpointing into the cluster's
checkpoint folder. Recommendations for every user use MLlib's blocked
scoring, which multiplies factor blocks and keeps a bounded top-k per user
without materialising user-item pairs as rows.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import first_n
from tidewater.session import ensure_checkpoint_dir


def fit_als(ratings: DataFrame, rank: int = 10, iterations: int = 6, reg: float = 0.01,
            user_col: str = "user_id", item_col: str = "movie_id", rating_col: str = "rating",
            checkpoint_interval: int = 2, seed: int | None = None) -> ALSModel:
    """Fits ALS; the defaults follow the classic RDD API (rank 10, 6
    iterations, regularisation 0.01), not the DataFrame API's 0.1."""
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol=user_col, itemCol=item_col,
              ratingCol=rating_col, implicitPrefs=False, nonnegative=False,
              checkpointInterval=checkpoint_interval, coldStartStrategy="nan")
    if seed is not None:
        als = als.setSeed(seed)
    return als.fit(ratings)


def _flatten(recs: DataFrame, user_col: str, item_col: str) -> DataFrame:
    exploded = recs.select(user_col, F.posexplode("recommendations").alias("_pos", "_r"))
    return exploded.select(user_col, (F.col("_pos") + 1).cast("int").alias("rank"),
                           F.col(f"_r.{item_col}").alias(item_col),
                           F.col("_r.rating").cast("double").alias("score"))


def recommend_for(model: ALSModel, users: DataFrame, k: int = 10, user_col: str = "user_id",
                  item_col: str = "movie_id") -> DataFrame:
    """Top ``k`` items for the users in ``users`` (a DataFrame with the user
    column); unknown users get no rows."""
    return _flatten(model.recommendForUserSubset(users.select(user_col).distinct(), k),
                    user_col, item_col)


def recommend_all(model: ALSModel, k: int = 10, user_col: str = "user_id",
                  item_col: str = "movie_id") -> DataFrame:
    """``user, rank, item, score`` for the ``k`` highest dot products of every
    user, over every rated item; already-rated items are not excluded and
    scores are not clipped."""
    return _flatten(model.recommendForAllUsers(k), user_col, item_col)


def recommend_from_factors(spark: SparkSession, model_path: str, user_id: int, k: int = 10,
                           user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """``user, rank, item, score``: the ``k`` best items for one user, from a saved model.

    Only that user's factors and the items' are read. A user without factors
    gets no rows.
    """
    mine = (spark.read.parquet(f"{model_path}/userFactors").where(F.col("id") == user_id)
            .select("features").first())
    factors = [float(x) for x in mine["features"]] if mine else []
    score = F.aggregate(F.zip_with("features", F.array(*map(F.lit, factors)), lambda a, b: a * b),
                        F.lit(0.0), lambda total, x: total + x)
    items = spark.read.parquet(f"{model_path}/itemFactors").where(F.lit(mine is not None))
    best = first_n(items.select(F.col("id").alias(item_col), score.alias("score")), k,
                   [F.desc("score"), F.col(item_col).asc()])
    return best.select(F.lit(user_id).cast("int").alias(user_col), "rank", item_col, "score")
