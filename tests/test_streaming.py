"""Streams give the batch result, also after a restart and a replayed batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.operators.classifier import fit_sentiment_model, load_model, save_model
from tidewater.operators.keyed import latest_per_key
from tidewater.streaming import feeds


def _split_into_files(df, folder: Path, parts: int, order: str) -> list[Path]:
    """Writes ``df`` as ``parts`` Parquet files by ranges of ``order``."""
    bounds = df.approxQuantile(order + "_epoch", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    out = []
    for i in range(parts):
        chunk = df.where((F.col(order + "_epoch") > edges[i]) & (F.col(order + "_epoch") <= edges[i + 1]))
        path = folder / f"chunk{i}"
        chunk.drop(order + "_epoch").coalesce(1).write.parquet(str(path))
        out.append(path)
    return out


@pytest.fixture(scope="module")
def model(spark, sf0001, tmp_path_factory):
    posts = spark.read.parquet(f"{sf0001}/labelled_posts.parquet")
    path = str(tmp_path_factory.mktemp("model") / "m")
    save_model(fit_sentiment_model(posts), path)
    return load_model(path)


def _move(src: Path, dest: Path) -> None:
    for f in src.glob("part-*.parquet"):
        f.rename(dest / f"{src.name}-{f.name}")


def test_wire_stream_restart_equals_batch(spark, sf0001, model, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/wire_lines.parquet")
    staged = _split_into_files(lines.withColumn("received_at_epoch", F.col("received_at").cast("double")),
                               tmp_path / "staged", 4, "received_at")
    source = tmp_path / "source"
    source.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        stream = feeds.read_stream(spark, str(source), lines.schema, max_files_per_trigger=1)
        query = feeds.start_scoring(feeds.score_wire_lines(stream, model), out, checkpoint,
                                    available_now=True)
        query.awaitTermination()

    for chunk in staged[:2]:
        _move(chunk, source)
    run()
    for chunk in staged[2:]:
        _move(chunk, source)
    run()
    commit_dir = Path(checkpoint) / "commits"
    last = max(int(p.name) for p in commit_dir.iterdir() if p.name.isdigit())
    (commit_dir / str(last)).unlink()
    (commit_dir / f".{last}.crc").unlink(missing_ok=True)
    run()

    got = sorted(map(tuple, feeds.read_store(spark, out).collect()))
    scored = feeds.score_wire_lines(lines, model).where(~F.col("quarantined"))
    expected = latest_per_key(scored.drop("quarantined"), "_id", "received_at").select(
        "_id", "date", "query", "user", "tweet", "polarity", "probability")
    assert got == sorted(map(tuple, expected.collect()))
    assert len({r[0] for r in got}) == len(got)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == feeds.score_wire_lines(lines, model).where("quarantined").count()


def test_relay_stream_equals_batch(spark, sf0001, tmp_path):
    payloads = spark.read.parquet(f"{sf0001}/post_json.parquet")
    source = tmp_path / "source"
    payloads.repartition(3).write.parquet(str(source))
    stream = feeds.read_stream(spark, str(source), payloads.schema, max_files_per_trigger=1)
    feeds.start_relay(stream, str(tmp_path / "lines"), str(tmp_path / "cp"),
                      available_now=True).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "lines")).collect()))
    assert got == sorted(map(tuple, feeds.relay_lines(payloads).collect()))
    assert got


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    from tidewater.plans import streams
    spark.read.parquet(f"{sf0001}/post_json.parquet").repartition(3).write.parquet(
        str(tmp_path / "post_json.parquet"))
    single, folder = (streams.relay_json_feed(spark, d).count() for d in (sf0001, str(tmp_path)))
    assert single == folder > 0
