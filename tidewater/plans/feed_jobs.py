"""Jobs over the raw post feed and the relayed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_dir
from tidewater.sources.posts import (filter_posts, parse_post_json, parse_wire_lines,
                                     skipped_counts)
from tidewater.sources.tables import read_table


def parse_post_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat posts; the skipped payloads are counted by kind next to them."""
    feed = parse_post_json(read_table(spark, tables_dir, "post_json"))
    skipped_counts(feed.skipped).write.json(f"{run_dir(spark, 'post-json')}/skipped")
    return feed.posts


def parse_wire_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relayed tab-separated lines split into id, date, query, user and text."""
    return parse_wire_lines(read_table(spark, tables_dir, "wire_lines"))


def filter_posts_job(spark: SparkSession, tables_dir: str, track: list[str] | None = None,
                     lang: str | None = None,
                     box: tuple[float, float, float, float] | None = None,
                     limit: int | None = None) -> DataFrame:
    """Feed posts passing the given keyword, language, box and limit conditions."""
    posts = parse_post_json(read_table(spark, tables_dir, "post_json")).posts
    return filter_posts(posts, track, lang, box, limit)
