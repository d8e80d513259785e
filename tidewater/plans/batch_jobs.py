"""The classic batch jobs: word count, rating histogram, minimum temperature
per station, movie means and the lowest-rated movies, plus their printable
reports and the line parsers behind them.

Each job takes a folder of stored tables and returns a DataFrame; quarantined
input (bad lines, conflicting ids) is written to a fresh folder under the
cluster's shared folder when a job sets it aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import two_decimals
from tidewater.functions.text import ascii_only
from tidewater.operators.aggregates import (average_rating, min_temperature, value_counts,
                                            word_count)
from tidewater.operators.ranking import first_n, global_rank
from tidewater.session import run_dir
from tidewater.sources.ratings import parse_movie_names, parse_rating_lines, with_titles
from tidewater.sources.tables import read_table
from tidewater.sources.weather import parse_weather_lines


def ratings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings (user_id, movie_id, rating) of the rating lines."""
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))[0]


def titles_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ASCII title per movie id (NULL for conflicting ids)."""
    return parse_movie_names(read_table(spark, tables_dir, "movie_lines"))[0]


def readings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weather readings of the weather lines."""
    return parse_weather_lines(read_table(spark, tables_dir, "weather_lines"))[0]


def parse_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings; invalid lines and their count go to a quarantine folder."""
    ratings, invalid = parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    root = run_dir(spark, "rating-lines")
    invalid.write.parquet(f"{root}/invalid")
    spark.read.parquet(f"{root}/invalid").agg(F.count(F.lit(1)).alias("invalid_lines")) \
        .write.json(f"{root}/invalid_count")
    return ratings


def parse_movie_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ASCII title per movie id; conflicting ids go to a quarantine folder."""
    titles, conflicts = parse_movie_names(read_table(spark, tables_dir, "movie_lines"))
    conflicts.write.parquet(f"{run_dir(spark, 'movie-names')}/conflicts")
    return titles


def parse_weather_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings; invalid lines go to a quarantine folder with the reason."""
    readings, invalid = parse_weather_lines(read_table(spark, tables_dir, "weather_lines"))
    invalid.write.parquet(f"{run_dir(spark, 'weather-lines')}/invalid")
    return readings


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct white-space-separated word of the book with its count."""
    return word_count(read_table(spark, tables_dir, "book_lines"), "line")


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words printed without non-ASCII characters, ordered by count.

    Words whose printed form is empty are hidden; ``position`` counts the
    shown rows by (count, word). The ranking is distributed, so a vocabulary
    of any size is numbered without a single-task window.
    """
    counts = word_count_job(spark, tables_dir).withColumn("printed", ascii_only("word"))
    shown = counts.where(F.col("printed") != "")
    ranked = global_rank(shown, [F.col("count").asc(), F.col("word").asc()], "position")
    return ranked.select(
        "word", "printed", "count", F.col("position").cast("int"),
        F.concat(F.col("printed"), F.lit(":\t\t"), F.col("count").cast("string")).alias("line"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value over the valid rating lines."""
    return value_counts(ratings_of(spark, tables_dir), "rating")


def min_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN reading per station in degrees Fahrenheit."""
    return min_temperature(readings_of(spark, tables_dir))


def min_temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station_id`` and ``station<TAB>min.xxF`` (half-even on the exact double)."""
    mins = min_temperature_by_station(spark, tables_dir)
    return mins.select("station_id", F.concat(F.col("station_id"), F.lit("\t"),
                                               two_decimals("min_temp_f"), F.lit("F")).alias("line"))


def average_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and number of ratings per rated movie, with its title."""
    means = average_rating(ratings_of(spark, tables_dir))
    return with_titles(means, titles_of(spark, tables_dir)).select(
        "movie_id", "title", "avg_rating", "num_ratings")


def lowest_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest means, ties by smaller id, then titles for those ``k``."""
    means = average_rating(ratings_of(spark, tables_dir))
    bottom = first_n(means, k, [F.col("avg_rating").asc(), F.col("movie_id").asc()])
    return with_titles(bottom, titles_of(spark, tables_dir)).select(
        F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "num_ratings")


def user_rating_history(spark: SparkSession, tables_dir: str,
                        user_id: int | None = None) -> DataFrame:
    """Every valid rating line of one user, with titles.

    Without ``user_id`` the smallest user id with a valid rating is used.
    """
    ratings = ratings_of(spark, tables_dir)
    if user_id is None:
        user_id = ratings.agg(F.min("user_id")).first()[0]
    mine = ratings.where(F.col("user_id") == F.lit(user_id))
    return with_titles(mine, titles_of(spark, tables_dir)).select(
        "user_id", "movie_id", "title", "rating")
