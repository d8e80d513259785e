"""Sampling and split jobs over the labelled posts, and the archive CSV round
trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import sampling
from tidewater.session import run_dir
from tidewater.sources.posts import (ARCHIVE_ENCODING, malformed_count, read_posts_csv,
                                     write_posts_csv)
from tidewater.sources.tables import read_table
from tidewater.sources.zipped import read_zipped_csv

POST_COLUMNS = ["tweet_id", "polarity", "created_at", "query", "screen_name", "tweet"]


def ties() -> list:
    """Order between rows sharing a tweet id: polarity, then text, NULL first."""
    return [F.col("polarity").asc_nulls_first(), F.col("tweet").asc_nulls_first()]


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_posts").select(*POST_COLUMNS)


def sample_about(spark: SparkSession, tables_dir: str, n: int = 20000, seed: int = 0) -> DataFrame:
    """A Bernoulli sample of about ``n`` labelled posts (``n = 0``: all)."""
    return sampling.sample_about(_posts(spark, tables_dir), n, seed)


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 20000, seed: str = "0") -> DataFrame:
    """Exactly ``min(n, rows)`` labelled posts ranked by ``md5(seed:tweet_id)``."""
    ranked = sampling.sample_exact(_posts(spark, tables_dir), n, "tweet_id", seed, ties())
    return ranked.select(F.col("rank").cast("int"), *POST_COLUMNS)


def split_random(spark: SparkSession, tables_dir: str, test_fraction: float = 0.3,
                 seed: int = 0) -> DataFrame:
    """Every labelled post with ``is_test`` drawn with probability ``test_fraction``."""
    return sampling.split_random(_posts(spark, tables_dir), test_fraction, seed)


def split_exact(spark: SparkSession, tables_dir: str, test_fraction: float = 0.5,
                seed: str = "0") -> DataFrame:
    """A fixed-size test part of the md5 ranking; training is every other tweet id."""
    return sampling.split_exact(_posts(spark, tables_dir), test_fraction, "tweet_id", seed, ties())


def posts_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the labelled posts as the archive CSV, reads them back with the
    declared schema and records how many malformed records were dropped."""
    root = run_dir(spark, "posts-csv")
    write_posts_csv(read_table(spark, tables_dir, "labelled_posts"), f"{root}/csv")
    dropped = malformed_count(spark, f"{root}/csv")
    spark.createDataFrame([(dropped, ARCHIVE_ENCODING)], "malformed long, encoding string") \
        .write.json(f"{root}/malformed")
    return read_posts_csv(spark, f"{root}/csv")


def zipped_posts_scan(spark: SparkSession, archive_glob: str,
                      member_pattern: str = "*.csv") -> DataFrame:
    """Posts from CSV members of zip archives (one archive per task); the
    archives that cannot be opened and the dropped records are written to a
    report folder next to the run."""
    scan = read_zipped_csv(spark, archive_glob, member_pattern)
    root = run_dir(spark, "zipped-scan")
    scan.bad_archives.write.json(f"{root}/unreadable_archives")
    scan.malformed.groupBy("archive", "member").count().write.json(f"{root}/malformed")
    return scan.records
