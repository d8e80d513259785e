"""Grouped counts, minimums and means.

All of these are ``groupBy().agg()`` with partially aggregatable functions
(count, sum, min, max), so each task combines its own rows before the
shuffle: a hot key (a common word, a busy station, a popular movie) costs one
partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import tenths_c_to_f
from tidewater.functions.text import split_whitespace


def explode_words(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """One row per white-space-separated token of ``col``."""
    return df.select(F.explode(split_whitespace(F.col(col))).alias(out))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, count``: every distinct token with its number of occurrences.

    Case, punctuation and non-ASCII characters are kept; words compare by
    exact code points.
    """
    return explode_words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``<col>, count`` for every distinct value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def min_temperature(readings: DataFrame, element: str = "TMIN") -> DataFrame:
    """``station_id, min_temp_f``: the lowest converted reading per station.

    Readings are kept when their element contains ``element`` as a
    case-sensitive substring; values are tenths of a degree C.
    """
    return (readings.where(F.col("element").contains(element))
            .groupBy("station_id")
            .agg(F.min(tenths_c_to_f("value")).alias("min_temp_f")))


def average_rating(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """``<key>, avg_rating, num_ratings`` from a per-key (sum, count)."""
    return ratings.groupBy(key).agg(F.avg("rating").alias("avg_rating"),
                                    F.count(F.lit(1)).alias("num_ratings"))


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """``rows`` and, with a predicate, ``matching`` in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if predicate is not None:
        aggs.append(F.count_if(predicate).alias("matching"))
    return df.agg(*aggs)


def describe(df: DataFrame, col: str) -> DataFrame:
    """``count, mean, stddev, min, max`` of ``col`` in one aggregate.

    stddev is the sample standard deviation (divisor n - 1), NULL below two
    rows.
    """
    c = F.col(col)
    return df.agg(F.count(c).alias("count"), F.avg(c).alias("mean"),
                  F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                  F.max(c).alias("max"))
