"""Readers for raw movie rating lines and the pipe-separated movie catalogue.

Both readers split text with built-in expressions and return two DataFrames:
the typed rows and the set-aside (quarantined) input with a reason, so bad
lines are kept for inspection instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import double_or_null, int32_or_null
from tidewater.functions.text import ascii_only, split_whitespace


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Rating lines -> ``(ratings, invalid)``.

    A line is split on runs of white space. It is a valid rating when it has at
    least three fields, fields 1 and 2 are 32-bit decimal integers and field 3
    is a decimal number; later fields are ignored. ``ratings`` has
    ``user_id int, movie_id int, rating double``, one row per valid line with
    repeats kept; ``invalid`` has ``line string, reason string``.
    """
    fields = split_whitespace(F.col(line_col))
    parsed = lines.select(
        F.col(line_col).alias("line"),
        F.size(fields).alias("_n"),
        int32_or_null(F.get(fields, 0)).alias("user_id"),
        int32_or_null(F.get(fields, 1)).alias("movie_id"),
        double_or_null(F.get(fields, 2)).alias("rating"),
    )
    ok = ((F.col("_n") >= 3) & F.col("user_id").isNotNull()
          & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    ratings = parsed.where(ok).select("user_id", "movie_id", "rating")
    reason = (F.when(F.col("_n") == 0, "empty")
              .when(F.col("_n") < 3, "too few fields")
              .when(F.col("user_id").isNull(), "bad user id")
              .when(F.col("movie_id").isNull(), "bad movie id")
              .otherwise("bad rating"))
    invalid = parsed.where(~ok | F.col("line").isNull()).select("line", reason.alias("reason"))
    return ratings, invalid


def parse_movie_names(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Catalogue lines ``id|title|...`` -> ``(titles, conflicts)``.

    A valid line has at least two '|'-separated fields (no quoting) and a
    32-bit integer id. The title is field 2 with non-ASCII characters deleted.
    ``titles`` has one row per id: the title when every valid line of the id
    agrees, else NULL. ``conflicts`` lists each distinct ``(movie_id, title)``
    of the ids whose lines disagree.

    min/max are combined map-side, so a hot id costs no more than a cold one.
    """
    fields = F.split(F.col(line_col), r"\|")
    parsed = (lines
              .select(F.size(fields).alias("_n"),
                      int32_or_null(F.get(fields, 0)).alias("movie_id"),
                      ascii_only(F.get(fields, 1)).alias("title"))
              .where((F.col("_n") >= 2) & F.col("movie_id").isNotNull())
              .select("movie_id", "title"))
    per_id = parsed.groupBy("movie_id").agg(F.min("title").alias("_lo"),
                                            F.max("title").alias("_hi"))
    titles = per_id.select(
        "movie_id",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("title"))
    conflict_ids = per_id.where(F.col("_lo") != F.col("_hi")).select("movie_id")
    conflicts = parsed.join(conflict_ids, "movie_id", "left_semi").distinct()
    return titles, conflicts


def with_titles(df: DataFrame, titles: DataFrame, key: str = "movie_id") -> DataFrame:
    """Left equi-join of titles by movie id; unknown ids get a NULL title.

    No broadcast hint: adaptive execution broadcasts the catalogue at runtime
    when its measured size is under the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    return df.join(titles, key, "left")
