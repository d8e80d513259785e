"""Streaming jobs run to completion over a stored table: the table folder is
the stream source, an ``availableNow`` trigger drains it in micro-batches,
and the result is read back from the sink.

In production the same queries run with ``processingTime='60 seconds'`` over
a landing folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.bayes import fit_multinomial
from tidewater.operators.classifier import load_model
from tidewater.operators.keyed import read_current
from tidewater.plans.sentiment import trained_model_path
from tidewater.plans.text_features import tokens_of
from tidewater.session import run_dir
from tidewater.sources.tables import table_path
from tidewater.streaming import feeds, hourly


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    # A pattern makes the source list a folder of part files and a single file alike.
    return feeds.read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _scored_wire_lines(spark: SparkSession, tables_dir: str) -> str:
    """Drains the wire lines into a new prediction store; returns its folder."""
    model = load_model(trained_model_path(spark, tables_dir))
    root = run_dir(spark, "wire-stream")
    scored = feeds.score_wire_lines(_table_stream(spark, tables_dir, "wire_lines"), model)
    feeds.start_scoring(scored, root, f"{root}/checkpoint", available_now=True).awaitTermination()
    return root


def score_wire_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relayed wire lines scored into the prediction store; newest per id."""
    return feeds.read_store(spark, _scored_wire_lines(spark, tables_dir))


def prediction_store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction store of all wire lines, compacted to one row per post id
    as a new version that readers can use as it is."""
    root = _scored_wire_lines(spark, tables_dir)
    feeds.write_snapshot(spark, root)
    return read_current(spark, f"{root}/snapshots")


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and their predicted polarity for every hour in which posts were written."""
    root = run_dir(spark, "hourly-sentiment")
    model = fit_multinomial(tokens_of(spark, tables_dir))
    hourly.start_hourly(_table_stream(spark, tables_dir, "wire_lines"), model, f"{root}/classified",
                        f"{root}/checkpoint", available_now=True).awaitTermination()
    return hourly.read_hours(spark, f"{root}/classified")


def relay_json_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON payloads relayed as filtered, flat, HTML-free wire lines."""
    root = run_dir(spark, "relay")
    payloads = _table_stream(spark, tables_dir, "post_json")
    feeds.start_relay(payloads, f"{root}/lines", f"{root}/checkpoint",
                      available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/lines")


def live_feed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON feed -> relay lines -> scores -> prediction store, in one stream."""
    model = load_model(trained_model_path(spark, tables_dir))
    root = run_dir(spark, "live-feed")
    lines = feeds.relay_lines(_table_stream(spark, tables_dir, "post_json"))
    scored = feeds.score_wire_lines(lines, model)
    feeds.start_scoring(scored, root, f"{root}/checkpoint", available_now=True).awaitTermination()
    return feeds.read_store(spark, root)
