"""Movie recommendations and similar movies from the rating lines."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.recommend import fit_als, recommend_all, recommend_from_factors
from tidewater.operators.similarity import similar_items
from tidewater.plans.batch_jobs import ratings_of, titles_of
from tidewater.session import run_dir
from tidewater.sources.ratings import with_titles


def fit_factors(spark: SparkSession, tables_dir: str) -> str:
    """Fits the factors on all ratings and saves them; returns the model's folder."""
    path = f"{run_dir(spark, 'als')}/model"
    fit_als(ratings_of(spark, tables_dir)).write().overwrite().save(path)
    return path


def als_recommendations(spark: SparkSession, tables_dir: str, k: int = 10,
                        model_path: str | None = None) -> DataFrame:
    """Every user's ``k`` highest-scored movies with titles.

    The factors are those saved at ``model_path``; without one they are fitted
    and saved for later runs.
    """
    model = ALSModel.load(model_path or fit_factors(spark, tables_dir))
    return with_titles(recommend_all(model, k), titles_of(spark, tables_dir)).select(
        "user_id", "rank", "movie_id", "title", "score")


def recommend_for_user(spark: SparkSession, tables_dir: str, user_id: int | None = None, k: int = 10,
                       model_path: str | None = None) -> DataFrame:
    """The ``k`` best movies for one user, by default the smallest user id with a rating.

    Scores come from the factors saved at ``model_path``, as
    ``als_recommendations`` leaves them; without one they are fitted first.
    """
    model_path = model_path or fit_factors(spark, tables_dir)
    if user_id is None:
        user_id = ratings_of(spark, tables_dir).agg(F.min("user_id")).first()[0]
    best = recommend_from_factors(spark, model_path, -1 if user_id is None else user_id, k)
    return with_titles(best, titles_of(spark, tables_dir)).select(
        "user_id", "rank", "movie_id", "title", "score")


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every rated movie the ``k`` movies that the same users rated most alike."""
    titles = titles_of(spark, tables_dir)
    found = similar_items(ratings_of(spark, tables_dir), k).select(
        F.col("item").cast("int").alias("movie_id"), "rank", F.col("similar_id").cast("int"), "similarity")
    others = titles.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return with_titles(found, titles).join(others, "similar_id", "left").select(
        "movie_id", "title", "rank", "similar_id", "similar_title", "similarity")
