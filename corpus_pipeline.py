"""The corpus pipeline: from raw documents to a tokenised training mix.

Each stage takes the documents that the stage before it kept and returns the
documents it keeps, with the same columns; the last one adds their tokens.
Every stage is written as Parquet and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import encode_texts
from tidewater.llm.mixing import cycled_weights, mixed_documents
from tidewater.llm.quality import drop_rejected
from tidewater.llm.repeats import drop_repeats
from tidewater.llm.simhash import drop_near_copies
from tidewater.llm.tables import stored
from tidewater.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """Brings the length column up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops rejected documents and boilerplate lines."""
    return _measured(drop_rejected(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that earlier documents have, and documents that were nothing else."""
    removed = "_removed_words"
    stripped = drop_repeats(docs, removed=removed)
    return _measured(stripped.where((F.col(removed) == 0) | (F.length("text") > 0)).drop(removed))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents of each source up to its share of the mix."""
    return _measured(mixed_documents(docs, cycled_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's packed token ids, once they decode to its text."""
    coded = encode_texts(docs)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    error = F.raise_error(F.lit("the tokens of a document don't decode to its text")).cast("binary")
    return coded.withColumn("tokens", F.when(same, F.col("tokens")).otherwise(error)).drop("decoded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
