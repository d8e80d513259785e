"""Changes to keyed tables (collections of documents with a unique key).

Plain Parquet has no in-place update, and a path cannot be overwritten while
it is being read. Each change is therefore a set-based transformation that
returns the new table; ``write_version`` stores it as a new version folder
next to the old ones, and ``read_current`` reads the newest version back.

Joins here are equi-joins on the key; the only one-row sides are aggregates
(a lowest matching id), which are broadcast because their size is fixed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.relational import lookup_join

VERSION_COL = "version"


def write_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version folder under ``root`` and returns its path.

    Versions are numbered by the write time in milliseconds, so a later
    version sorts after an earlier one; earlier versions are never touched.
    """
    version = int(time.time() * 1000)
    path = f"{root.rstrip('/')}/{VERSION_COL}={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a versioned table."""
    versions = spark.read.option("mergeSchema", True).parquet(root)
    newest = versions.agg(F.max(VERSION_COL)).first()[0]
    return versions.where(F.col(VERSION_COL) == newest).drop(VERSION_COL)


def _match(predicate: Column | None) -> Column:
    """A predicate where NULL counts as no match; ``None`` matches every row."""
    return F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))


def insert_generated(table: DataFrame, rows: DataFrame, key: str = "_id") -> DataFrame:
    """Appends ``rows`` with freshly generated unique keys.

    New keys are ``max(existing key) + 1 + monotonically_increasing_id()``:
    unique across the whole job with no shuffle, and all above the existing
    keys. The ids depend on partitioning, so write the result once
    (``write_version``) and read it back before reusing the ids.
    """
    top = table.agg(F.max(key)).first()[0]
    start = (top if top is not None else 0) + 1
    new_rows = rows.withColumn(key, F.lit(start) + F.monotonically_increasing_id())
    return table.unionByName(new_rows, allowMissingColumns=True)


@dataclass
class InsertResult:
    table: DataFrame
    rejected: DataFrame


def insert_with_ids(table: DataFrame, batch: DataFrame, key: str = "_id") -> InsertResult:
    """Appends batch rows that carry their own key.

    A batch row is accepted when its key is absent from ``table`` and occurs
    exactly once in the batch; every copy of a repeated key is rejected.
    Rejected rows come back with ``reason`` 'existing id' or
    'repeated in batch'.
    """
    existing = table.select(key).distinct().withColumn("_exists", F.lit(True))
    per_key = (batch.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
               .join(existing, key, "left"))
    marked = (lookup_join(batch, per_key, key, "_copies")
              .withColumn("_exists", F.coalesce("_exists", F.lit(False))))
    accepted = marked.where(~F.col("_exists") & (F.col("_copies") == 1)).drop("_exists", "_copies")
    rejected = (marked.where(F.col("_exists") | (F.col("_copies") > 1))
                .withColumn("reason", F.when(F.col("_exists"), "existing id")
                            .otherwise("repeated in batch"))
                .drop("_exists", "_copies"))
    return InsertResult(table.unionByName(accepted, allowMissingColumns=True), rejected)


@dataclass
class UpsertResult:
    table: DataFrame
    winners: DataFrame


def latest_per_key(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` for each key, whole.

    ``max_by`` is combined map-side, so a key with millions of changes is
    reduced inside each task before the shuffle.
    """
    others = [c for c in batch.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (batch.groupBy(key)
            .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def upsert(table: DataFrame, batch: DataFrame, key: str, order_col: str,
           keep: list[str] | None = None) -> UpsertResult:
    """Applies a batch by key: the latest change per key replaces the stored
    row whole, or is inserted.

    Columns only in ``table`` are NULL on replaced or inserted rows; columns
    only in the batch are NULL on untouched rows. ``keep`` limits the batch
    columns carried into the table (default: all but ``order_col``).
    """
    winners = latest_per_key(batch, key, order_col)
    cols = keep if keep is not None else [c for c in winners.columns if c != order_col]
    winners = winners.select(*cols)
    untouched = table.join(winners.select(key), key, "left_anti")
    return UpsertResult(untouched.unionByName(winners, allowMissingColumns=True), winners)


def upsert_counts(table: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """``inserted, replaced``: how many winning keys were new or already stored."""
    flagged = winners.select(key).join(
        table.select(key).withColumn("_stored", F.lit(True)), key, "left")
    return flagged.agg(F.count_if(F.col("_stored").isNull()).alias("inserted"),
                       F.count_if(F.col("_stored").isNotNull()).alias("replaced"))


def _first_match(table: DataFrame, predicate: Column | None, key: str) -> DataFrame:
    """One row holding the lowest key that matches (NULL when none does)."""
    return table.where(_match(predicate)).agg(F.min(key).alias(key))


def _changed(values: dict[str, object]) -> Column:
    """True when setting ``values`` changes the row (NULL-safe comparison)."""
    checks = [~F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _set_where(table: DataFrame, target: Column, values: dict[str, object]) -> DataFrame:
    out = table.withColumn("_hit", target)
    out = out.withColumn("modified", F.col("_hit") & _changed(values))
    out = out.withColumns({c: F.when(F.col("_hit"), F.lit(v)).otherwise(F.col(c))
                           for c, v in values.items()})
    return out.drop("_hit")


def update_many(table: DataFrame, predicate: Column | None, values: dict[str, object]) -> DataFrame:
    """Sets ``values`` on every matching row; ``modified`` marks rows that changed."""
    return _set_where(table, _match(predicate), values)


def update_one(table: DataFrame, predicate: Column | None, values: dict[str, object],
               key: str = "_id") -> DataFrame:
    """Sets ``values`` on the matching row with the lowest key only."""
    first = _first_match(table, predicate, key).withColumn("_target", F.lit(True))
    marked = table.join(F.broadcast(first), key, "left")
    target = F.coalesce(F.col("_target"), F.lit(False))
    return _set_where(marked, target, values).drop("_target")


def update_counts(table: DataFrame, updated: DataFrame, predicate: Column | None) -> DataFrame:
    """``matched, modified``: rows of ``table`` that the predicate matched before the
    update, which may change the tested column, and rows it changed."""
    matched = table.agg(F.count_if(_match(predicate)).alias("matched"))
    return matched.join(updated.agg(F.count_if(F.col("modified")).alias("modified")))


def delete_many(table: DataFrame, predicate: Column | None) -> DataFrame:
    """Rows that do not match; no predicate deletes everything."""
    return table.where(~_match(predicate))


def delete_one(table: DataFrame, predicate: Column | None, key: str = "_id") -> DataFrame:
    """Every row except the matching one with the lowest key."""
    first = _first_match(table, predicate, key).where(F.col(key).isNotNull())
    return table.join(F.broadcast(first), key, "left_anti")
