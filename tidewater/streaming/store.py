"""The prediction store: a keyed table of scored posts.

Writers append one folder per batch (``writer=W/batch_id=N``), overwriting
only their own folder, so a replayed micro-batch rewrites the same rows and
never duplicates them, and two writers that both start at batch 0 never
touch each other's rows. Readers resolve the newest row per ``_id``; the resolution
is a ``max_by`` aggregate, combined map-side, so a post relayed thousands of
times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "_id"
BATCH_COL = "batch_id"
WRITER_COL = "writer"


def write_batch(rows: DataFrame, root: str, batch_id: int, writer: str = "batch") -> str:
    """Writes (or rewrites) the rows of one batch of one writer; returns its folder."""
    path = f"{root.rstrip('/')}/{WRITER_COL}={writer}/{BATCH_COL}={int(batch_id)}"
    rows.write.mode("overwrite").parquet(path)
    return path


def next_batch_id(spark: SparkSession, root: str) -> int:
    """The batch id after the newest stored batch (0 for a new store)."""
    try:
        top = spark.read.parquet(root).agg(F.max(BATCH_COL)).first()[0]
    except AnalysisException:
        return 0
    return 0 if top is None else int(top) + 1


def read_latest(spark: SparkSession, root: str, order: list[str] | None = None,
                key: str = KEY) -> DataFrame:
    """One row per key: the stored row with the largest ``order`` values
    (default: the latest batch), whole. Order columns not in the stored rows'
    business columns are dropped from the result."""
    stored = spark.read.option("mergeSchema", True).parquet(root)
    order = order or [BATCH_COL]
    value_cols = [c for c in stored.columns if c not in (key, BATCH_COL, WRITER_COL)]
    latest = stored.groupBy(key).agg(F.max_by(
        F.struct(*[F.col(c) for c in value_cols]),
        F.struct(*[F.col(c) for c in order])).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def compact(spark: SparkSession, root: str, out_root: str,
            order: list[str] | None = None) -> str:
    """Writes the store resolved to one row per key as a new table version
    under ``out_root`` (the batch folders are left as they are), so readers
    of the snapshot need no resolution; returns the version path."""
    from tidewater.operators.keyed import write_version
    return write_version(read_latest(spark, root, order), out_root)
