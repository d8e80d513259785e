"""Generic CSV and report files: headed CSV tables, time-stamped exports and
small JSON reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """A CSV table with a declared schema (no inference), quotes doubled."""
    return (spark.read.schema(schema).option("header", header).option("escape", '"')
            .option("multiLine", True).csv(path))


def read_label_table(spark: SparkSession, path: str) -> DataFrame:
    """The saved label table: ``label_id double, label_predicted string``."""
    return read_csv(spark, path, "label_id double, label_predicted string")


def run_stamp(now: dt.datetime | None = None) -> str:
    """The export file-name stamp, ``%Y%m%d_%H%M%S`` in UTC."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def write_csv(df: DataFrame, path: str, stamped: bool = False, mode: str = "errorifexists") -> str:
    """Writes ``df`` as CSV with a header (quotes doubled); with ``stamped``
    the folder name gets the run-time suffix. Returns the folder written."""
    target = f"{path}_{run_stamp()}" if stamped else path
    df.write.mode(mode).option("header", True).option("escape", '"').csv(target)
    return target


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a small result (metrics, counts) as JSON lines."""
    df.coalesce(1).write.mode(mode).json(path)
