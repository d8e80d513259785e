"""Reading stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Where a named table lives in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spreads a table that arrives in fewer partitions than the cluster has
    cores (a single small file is one task) over all cores.

    Large tables already come in many splits and are returned as they are,
    so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of one stored table; Catalyst prunes columns and pushes filters."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value string``."""
    return spread(spark.read.text(path))
