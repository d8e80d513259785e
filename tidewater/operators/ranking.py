"""Sorting, top-k and distributed row numbering.

``row_number()`` over a window with no partition moves every row into one
task. ``global_rank`` numbers a whole table instead with a range-partitioned
sort: one checkpoint of the sorted rows, then each row adds its partition's
offset, from a table of one row per partition, to its position inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Total sort; the caller includes a tie-breaker so the order is stable."""
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best ``n`` and only those meet in one task, so this is for small ``n``.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in ``order`` (a total order).

    Works for any number of rows: rows are range-partitioned on the order
    keys and sorted inside partitions, checkpointed so the partitioning is
    fixed, and numbered as partition offset + position in partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Rows tied on every order key are interchangeable; numbering them by
    # their input position lets the range partitioner split a large tied
    # group over several tasks instead of sorting it in one.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = list(order) + [F.col("_tie").asc()]
    # Without an explicit count the shuffle uses the session's partitions and
    # adaptive execution may merge small ones.
    ranged = (keyed.repartitionByRange(num_partitions, *full_order) if num_partitions
              else keyed.repartitionByRange(*full_order))
    sorted_rows = (ranged
                   .sortWithinPartitions(*full_order)
                   .drop("_tie")
                   .checkpoint(eager=True))
    placed = (sorted_rows.withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << 33) - 1))))
    # One row per partition, so the window and the broadcast stay small.
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_index") + 1)
            .drop("_part", "_index", "_offset"))
