"""Connected components of a link table of any size, on DataFrames alone.

Alternating stars: in turn, every node hands its larger neighbours, and then
its smaller ones, to the smallest node it knows. The links shrink to one star
per component in a number of rounds that grows with the logarithm of the
longest chain. Each round is written to the shared folder, so a lost executor
costs at most that round, and both sides of every join are plain scans, so
adaptive execution can split a node that holds many of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node that has a link.

    ``a`` and ``b`` are long columns. Nulls, loops and repeated links are
    ignored; a node without a link to another one gets no row.
    """
    stars = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        before = state
        stars = _small_star(_large_star(stars))


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node around it."""
    least = stored(links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least")),
                   "least")
    return (links.join(least, "low", "left")
            .select("high", F.coalesce("least", "low").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    links = stored(links, "links")
    least = stored(links.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = (links.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return stored(moved.union(least.select("high", "least")).distinct(), "links")
