"""Jobs that turn the labelled posts into tokens and features: cleansed
tokens, vocabulary statistics, hashed counts, count vectors, TF-IDF and the
label index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import features as feat
from tidewater.sources.tables import read_table

TFIDF_TERMS = 2500


def posts(spark: SparkSession, tables_dir: str, name: str = "labelled_posts") -> DataFrame:
    """A posts table by name."""
    return read_table(spark, tables_dir, name)


def tokens_of(spark: SparkSession, tables_dir: str, name: str = "labelled_posts",
              lower_result: bool = True) -> DataFrame:
    """A posts table with its cleansed tokens."""
    return feat.with_tokens(posts(spark, tables_dir, name), lower_result=lower_result)


def cleanse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tweet_id, polarity, tokens`` of every labelled post."""
    return tokens_of(spark, tables_dir).select("tweet_id", "polarity", "tokens")


def vocabulary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token with its frequency and document frequency."""
    return feat.vocabulary_counts(tokens_of(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str, k: int = TFIDF_TERMS) -> DataFrame:
    """The ``k`` most frequent terms, ties by term."""
    top = feat.top_terms(vocabulary_counts(spark, tables_dir), k)
    return top.select(F.col("rank").cast("int"), "term", "frequency")


def vocabulary_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary as one sorted array."""
    return feat.vocabulary_array(vocabulary_counts(spark, tables_dir))


def presence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known distinct tokens of each evaluation post, sorted."""
    vocab = vocabulary_counts(spark, tables_dir)
    return feat.presence(tokens_of(spark, tables_dir, "eval_posts"), vocab)


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of each labelled post."""
    return feat.hashed_term_counts(tokens_of(spark, tables_dir))


def count_vectors(spark: SparkSession, tables_dir: str,
                  max_features: int | None = None) -> DataFrame:
    """Vocabulary-index term counts of each labelled post."""
    tokens = tokens_of(spark, tables_dir)
    index = feat.indexed_vocabulary(feat.vocabulary_counts(tokens), max_features)
    return feat.count_vectors(tokens, index)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ln((N + 1) / (doc_freq + 1))`` for every token."""
    tokens = tokens_of(spark, tables_dir)
    return feat.idf_weights(feat.vocabulary_counts(tokens), tokens.count())


def tfidf_features(train: DataFrame, others: list[DataFrame], max_features: int = TFIDF_TERMS):
    """Fits the TF-IDF vocabulary and idf on ``train`` (rows with ``tokens``)
    and weights ``train`` and every frame in ``others`` the same way."""
    train_terms = feat.tfidf_terms(train)
    idf, _ = feat.tfidf_vocabulary(train_terms, "terms", max_features)
    weighted = [feat.tfidf_weights(train_terms, idf)]
    for df in others:
        weighted.append(feat.tfidf_weights(feat.tfidf_terms(df), idf))
    return idf, weighted


def tfidf_vectors(spark: SparkSession, tables_dir: str,
                  max_features: int = TFIDF_TERMS) -> DataFrame:
    """Unit-length TF-IDF weights over the most frequent terms."""
    _, (weighted,) = tfidf_features(tokens_of(spark, tables_dir), [], max_features)
    return weighted.select("tweet_id", "terms", "weights")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity labels indexed most frequent first."""
    return feat.label_index(posts(spark, tables_dir))
