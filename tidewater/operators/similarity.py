"""Similar items: the cosine of their rating vectors over all users.

Items are dealt into tiles. A pair of tiles is one piece of work, or several
where there are many ratings, each with some of the users. It multiplies every
user's ratings in one tile with those in the other and adds the products up in
a table of fixed size. So a user with very many ratings is split over the tile
pairs, only items that share a user ever meet, and no pair of items is joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ranking import global_rank
from tidewater.session import run_dir

TILE_ITEMS = 1024
#: Ratings in one piece of work, on average.
PIECE_RATINGS = 500_000
PRODUCTS = 1 << 21
MOST_PARTITIONS = 4096


def _products(rows: pa.Table, tile: int) -> pa.Table:
    """``a, b, dot`` for the items of a tile pair that share a user; ``a < b``."""
    order = np.lexsort((rows["slot"].to_numpy(), rows["user"].to_numpy()))
    user, slot, side, weight = (rows[c].to_numpy()[order] for c in ("user", "slot", "side", "weight"))
    items = rows["item"].to_numpy()[order]
    names = np.zeros((2, tile), items.dtype)
    names[side, slot] = items
    same_tile = rows["same"][0].as_py()
    left = np.flatnonzero(side == 0)
    right = left if same_tile else np.flatnonzero(side == 1)
    first = np.searchsorted(user[right], user[left])
    count = np.searchsorted(user[right], user[left], "right") - first
    table = np.zeros(tile * tile)
    ends = np.cumsum(count)
    start = 0
    while start < len(left):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + PRODUCTS, "right")))
        n = count[start:end]
        a = np.repeat(left[start:end], n)
        b = right[np.repeat(first[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        np.add.at(table, slot[a] * tile + slot[b], weight[a] * weight[b])
        start = end
    found = np.flatnonzero(table)
    a, b = names[0][found // tile], names[0 if same_tile else 1][found % tile]
    once = a < b if same_tile else a != b
    return pa.table({"a": np.minimum(a, b)[once], "b": np.maximum(a, b)[once], "dot": table[found][once]})


def _dealt(means: DataFrame, numbered: DataFrame, tiles: int) -> DataFrame:
    """Ratings by tile pair (``low``, ``high``) and ``piece``, about PIECE_RATINGS in each at most."""
    # Neighbouring items go to different tiles, so that tiles have about as many ratings each.
    path = run_dir(means.sparkSession, "tiled-ratings")
    means.join(numbered, "item").select(
        "user", "item", (F.col("mean") / F.col("norm")).alias("weight"),
        (F.col("number") % tiles).cast("int").alias("tile"),
        F.floor(F.col("number") / tiles).cast("int").alias("slot")).write.parquet(path)
    placed = means.sparkSession.read.parquet(path)
    # A rating meets only the tiles in which its user rated something.
    users = placed.groupBy("user").agg(F.collect_set("tile").alias("others"), F.count("*").alias("n"))
    met = users.agg(F.sum(F.col("n") * F.size("others"))).first()[0] or 0
    pieces = max(1, math.ceil(met / (tiles * (tiles + 1) / 2) / PIECE_RATINGS))
    return (placed.join(users.select("user", "others"), "user").withColumn("other", F.explode("others"))
            .select("user", "item", "weight", "slot", (F.col("tile") > F.col("other")).cast("int").alias("side"),
                    (F.col("tile") == F.col("other")).alias("same"), F.least("tile", "other").alias("low"),
                    F.greatest("tile", "other").alias("high"),
                    F.pmod(F.xxhash64("user"), F.lit(pieces)).alias("piece"))
            .repartition(min(tiles * (tiles + 1) // 2 * pieces, MOST_PARTITIONS), "low", "high", "piece"))


def similar_items(ratings: DataFrame, k: int = 10, user_col: str = "user_id", item_col: str = "movie_id",
                  rating_col: str = "rating", digits: int = 6, tile: int = TILE_ITEMS) -> DataFrame:
    """``item, rank, similar_id, similarity``: the ``k`` items most similar to each.

    A user's rating of an item is the mean of all rows for it. Similarities are
    rounded to ``digits``; ties go to the smaller id, and items without a
    similarity above 0 aren't listed. Users and items are integers. A tile holds
    ``tile`` items, and its table the square of that.
    """
    means = ratings.groupBy(F.col(user_col).cast("long").alias("user"), F.col(item_col).cast("long").alias("item")) \
        .agg(F.avg(rating_col).alias("mean"))
    norms = means.groupBy("item").agg(F.sqrt(F.sum(F.col("mean") * F.col("mean"))).alias("norm")).where("norm > 0")
    numbered = global_rank(norms, [F.col("item").asc()], "number")
    tiles = (numbered.agg(F.max("number")).first()[0] or 0) // tile + 1
    dots = (_dealt(means, numbered, tiles)
            .groupBy("low", "high", "piece").applyInArrow(lambda rows: _products(rows, tile), "a long, b long, dot double")
            .groupBy("a", "b").agg(F.round(F.sum("dot"), digits).alias("similarity")).where("similarity > 0"))
    both = F.inline(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("similar_id")),
                            F.struct(F.col("b").alias("item"), F.col("a").alias("similar_id"))))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar_id")
    return (dots.select("similarity", both).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item", "rank", "similar_id", "similarity"))

