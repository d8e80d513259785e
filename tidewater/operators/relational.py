"""Projections, filters, set and key operations on DataFrames.

These are thin on purpose: each names one declarative step so Catalyst can
push filters into the Parquet scan and prune columns.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A key with more than one in this many rows is split over PARTS joins of its own.
HOT_SHARE = 1000
PARTS = 64


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, rows: str) -> DataFrame:
    """Left join to a table with one row per key, where some keys may fill much of ``df``.

    ``rows`` is a column of ``lookup``: how many rows of ``df`` have the key; an
    estimate will do, as it only decides how rows are spread. Fewer than
    ``HOT_SHARE`` keys can be frequent, so their list goes to every task; their
    rows, and those without a key, are dealt over ``PARTS`` parts. The result has
    ``key`` first, then the other columns of both.
    """
    total = lookup.agg(F.sum(rows).alias("_total"))
    hot = F.broadcast(lookup.crossJoin(F.broadcast(total))
                      .where(F.col(rows) * HOT_SHARE > F.col("_total"))
                      .select(key, F.lit(True).alias("_hot")))
    part = (F.monotonically_increasing_id() % PARTS).cast("int")
    dealt = (df.join(hot, key, "left")
             .withColumn("_part", F.when(F.col("_hot") | F.col(key).isNull(), part).otherwise(0))
             .drop("_hot"))
    last = F.when(F.col("_hot"), PARTS - 1).otherwise(0)
    copied = (lookup.join(hot, key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), last))).drop("_hot"))
    return dealt.join(copied, [key, "_part"], "left").drop("_part")


def project(df: DataFrame, include: list[str] | dict[str, Column | str],
            keep_id: str | None = None) -> DataFrame:
    """Keeps (list) or renames/derives (dict of name -> column) columns.

    ``keep_id`` names a key column kept first even when not listed, as a
    document store keeps ``_id`` unless it is switched off.
    """
    if isinstance(include, dict):
        cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in include.items()]
        names = list(include)
    else:
        cols = [F.col(c) for c in include]
        names = list(include)
    if keep_id and keep_id not in names:
        cols = [F.col(keep_id)] + cols
    return df.select(*cols)


def exclude(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drops the named columns."""
    return df.drop(*columns)


def where_equal(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Exact equality with a literal or another column; NULL never matches."""
    other = value if isinstance(value, Column) else F.lit(value)
    return df.where(F.col(col) == other)


def where_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-sensitive substring test."""
    return df.where(F.col(col).contains(text))


def where_greater(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Strictly greater; strings compare in binary UTF-8 byte order."""
    return df.where(F.col(col) > F.lit(value))


def regex_match(col: str, pattern: str) -> Column:
    """Regular-expression search (anchored only where the pattern says).

    NULL input never matches: the result is false, not NULL.
    """
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def where_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose column contains a match of ``pattern``."""
    return df.where(regex_match(col, pattern))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name, duplicates kept."""
    return a.unionByName(b, allowMissingColumns=True)


def without_keys(df: DataFrame, other: DataFrame, key: str | list[str]) -> DataFrame:
    """Anti join: rows of ``df`` whose key is absent from ``other``."""
    return df.join(other, key, "left_anti")
