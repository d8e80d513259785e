"""Intermediate tables in the cluster's shared folder, and row keys.

Stages that are read more than once, or whose partitioning must not change
under a later read, are written as Parquet under ``spark.checkpoint.dir`` and
read back. A lost executor then costs a reread, never a recount. Shuffle files
of such a stage are freed as soon as its table is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` to a fresh folder of the shared storage and reads it back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values; the position of a null counts.

    Equal rows share a key, so a table joined on it has to be distinct there.
    """
    parts: list[Column] = []
    for position, name in enumerate(columns):
        parts += [F.lit(position), F.col(name)]
    return F.xxhash64(*parts)
