"""Structured Streaming jobs: the JSON feed relay, wire-line scoring, and the
whole feed-to-store pipeline.

Scoring is stateless: the saved model is loaded once when the query is
built and applied to the streaming DataFrame; each micro-batch is written to
the prediction store by ``foreachBatch`` into its own ``batch_id`` folder,
so a batch replayed after a failure overwrites the same folder. The store
resolves the newest prediction per post id on read. The relay writes through
Spark's file sink, whose commit log gives exactly-once output across restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.classifier import score_posts
from tidewater.operators.keyed import write_version
from tidewater.sources.posts import (parse_post_json, parse_wire_lines, relay_filter,
                                     relay_query_text, to_wire_line)
from tidewater.streaming import store

DEFAULT_TRACK = ["heatwave", "ferry"]
DEFAULT_LANG = "en"
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
THRESHOLD = 0.7
PREDICTION_COLUMNS = ["_id", "date", "query", "user", "tweet", "polarity", "probability"]
#: The copy received last wins, and of those received together the line that sorts last.
STORE_ORDER = ["received_at", "line", store.BATCH_COL]


def read_stream(spark: SparkSession, path: str, schema: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet",
                **options: str) -> DataFrame:
    """An unbounded source over a folder (or glob) of files.

    Other formats (``text``, ``json``, ``socket``, ...) pass through ``fmt``
    and ``options``.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def relay_lines(payloads: DataFrame, track: list[str] = DEFAULT_TRACK, lang: str = DEFAULT_LANG,
                box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Raw JSON payloads -> ``received_at, line`` wire lines of passing posts.

    Empty, broken and notice payloads are dropped without stopping the feed.
    """
    posts = parse_post_json(payloads).posts.where(relay_filter(track, lang, box))
    return to_wire_line(posts, relay_query_text(track, lang, box))


def score_wire_lines(lines: DataFrame, model: PipelineModel,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Wire lines -> store rows ``_id, date, query, user, tweet, polarity,
    probability, received_at, line`` plus ``quarantined`` (no tweet id)."""
    parsed = parse_wire_lines(lines.withColumn("_line", F.col("line")))
    has_id = F.coalesce(F.col("tweet_id") != "", F.lit(False))
    scored = score_posts(model, parsed, threshold)
    return scored.select(
        F.col("tweet_id").alias("_id"), "date", "query", "user", "tweet",
        F.col("label_predicted").cast("int").alias("polarity"),
        F.col("probability").cast("float").alias("probability"),
        "received_at", F.col("_line").alias("line"), (~has_id).alias("quarantined"))


def _store_writer(store_root: str, quarantine_root: str, writer: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        store.write_batch(batch.where(~F.col("quarantined")).drop("quarantined"),
                          store_root, batch_id, writer)
        store.write_batch(batch.where(F.col("quarantined")).drop("quarantined"),
                          quarantine_root, batch_id, writer)
        batch.unpersist()
    return write


def start_scoring(scored: DataFrame, out_root: str, checkpoint: str,
                  processing_time: str | None = "60 seconds",
                  available_now: bool = False) -> StreamingQuery:
    """Starts the micro-batch writer into ``out_root/store`` (lines without
    an id go to ``out_root/quarantine``). Its batches are stored under a name
    made from ``checkpoint``: a restart replaces its own, a new checkpoint none."""
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = (scored.writeStream.foreachBatch(
        _store_writer(f"{out_root}/store", f"{out_root}/quarantine", name))
        .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_relay(payloads: DataFrame, out_path: str, checkpoint: str,
                processing_time: str | None = "60 seconds", available_now: bool = False,
                **filters) -> StreamingQuery:
    """Starts the relay into an exactly-once Parquet file sink at ``out_path``."""
    writer = (relay_lines(payloads, **filters).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_store(spark: SparkSession, out_root: str) -> DataFrame:
    """The prediction store after streaming: the winning row per ``_id``,
    without the ordering columns."""
    return store.read_latest(spark, f"{out_root}/store", STORE_ORDER).select(*PREDICTION_COLUMNS)


def write_snapshot(spark: SparkSession, out_root: str) -> str:
    """Writes the store, one row per ``_id``, as a new version under
    ``out_root/snapshots``; returns its path. Earlier versions stay as they are."""
    return write_version(read_store(spark, out_root), f"{out_root}/snapshots")
