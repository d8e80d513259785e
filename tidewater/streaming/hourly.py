"""Hourly sentiment of relayed posts, by the hour they were written.

Posts come late, repeatedly, and in changed copies. The stream keeps the
winning copy of every post id as keyed state in Spark's state store, so each
micro-batch passes on only the posts whose winner is new or has changed. Those
are scored and written to the batch's own folder; a replayed batch rewrites it.
A corrected post supersedes its older row when the hours are counted, so it
leaves the hour and class it was in before.

State grows with the number of distinct ids. Use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) where it outgrows memory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import bayes
from tidewater.operators.features import with_tokens
from tidewater.sources.posts import parse_wire_lines, written_at
from tidewater.streaming import store


def winning_copies(lines: DataFrame) -> DataFrame:
    """``_id, line``: of every id's lines the one received last, and of those
    received together the one that sorts last. Works on tables and streams."""
    parsed = parse_wire_lines(lines.withColumn("_line", F.col("line")))
    return (parsed.where(F.col("tweet_id") != "").groupBy(F.col("tweet_id").alias("_id"))
            .agg(F.max(F.struct("received_at", "_line"))["_line"].alias("line")))


def classified_hours(copies: DataFrame, model: bayes.LinearClassModel, threshold: float = 0.7) -> DataFrame:
    """``_id, hour, label_predicted`` of each post; hour is NULL without a proper date."""
    posts = parse_wire_lines(copies).withColumn("hour", F.date_trunc("hour", written_at("date")))
    scored = bayes.score(model, with_tokens(posts), "counts", "tokens", ["_id", "hour"])
    return bayes.with_posterior(scored, model.classes, threshold).select("_id", "hour", "label_predicted")


def start_hourly(lines: DataFrame, model: bayes.LinearClassModel, out_root: str, checkpoint: str,
                 threshold: float = 0.7, processing_time: str | None = "60 seconds",
                 available_now: bool = False) -> StreamingQuery:
    """Starts the job on a stream of ``received_at, line``; ``read_hours`` has its result."""
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(classified_hours(batch, model, threshold), out_root, batch_id, name)

    writer = (winning_copies(lines).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_hours(spark: SparkSession, out_root: str) -> DataFrame:
    """``hour, posts, negative, neutral, positive``: every post once, as last classified."""
    latest = store.read_latest(spark, out_root)
    classes = [F.count_if(F.col("label_predicted") == label).alias(name)
               for label, name in ((0, "negative"), (2, "neutral"), (4, "positive"))]
    return latest.groupBy("hour").agg(F.count("*").alias("posts"), *classes)
