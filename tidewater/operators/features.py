"""Text features over cleansed tokens: vocabulary, counts, hashing, TF-IDF,
presence and label indexing.

Vocabularies are kept as DataFrames (one row per term) rather than collected
to the driver, because their size grows with the data. Per-row features that
need the vocabulary are computed by exploding ``(row id, term, count)``,
joining on the term and regrouping by row id; adaptive execution broadcasts
the vocabulary side when it is measured small and splits hot terms otherwise.
Only the TF-IDF vocabulary, whose size is capped by ``max_features``, travels
with the plan, inside MLlib stages that look terms up in a hash map.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, HashingTF,
                                Normalizer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.text import terms_of, with_cleansed_tokens
from tidewater.operators.ranking import global_rank
from tidewater.operators.relational import lookup_join

HASH_BUCKETS = 1 << 18
ROW_ID = "_row"


def with_tokens(df: DataFrame, text_col: str = "tweet", out: str = "tokens",
                stop_words: list[str] | None = None, lower_result: bool = True) -> DataFrame:
    """Adds the cleansed tokens of ``text_col`` (see ``functions.text``)."""
    return with_cleansed_tokens(df, text_col, out, stop_words, lower_result)


def term_counts(tokens: Column | str) -> Column:
    """``array<struct<term, n>>``: each distinct token of a row with its count."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(F.array_distinct(tokens), lambda d: F.struct(
        d.alias("term"), F.size(F.filter(tokens, lambda t: t == d)).cast("long").alias("n")))


def exploded_terms(df: DataFrame, tokens_col: str, keep: list[str]) -> DataFrame:
    """``keep..., term, n`` for every distinct token of every row (inner)."""
    return (df.select(*keep, F.explode(term_counts(tokens_col)).alias("_tc"))
            .select(*keep, F.col("_tc.term").alias("term"), F.col("_tc.n").alias("n")))


def vocabulary_counts(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, frequency, doc_freq`` over all rows, repeats counted.

    Every token gives one entry, and every distinct token of a row one more, so
    the work is linear in the length of a post.
    """
    def entries(tokens: Column, distinct: bool) -> Column:
        return F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(distinct).alias("distinct")))

    tokens = F.col(tokens_col)
    both = F.concat(entries(tokens, False), entries(F.array_distinct(tokens), True))
    return (df.select(F.inline(both)).groupBy("term")
            .agg(F.count_if(~F.col("distinct")).alias("frequency"),
                 F.count_if("distinct").alias("doc_freq")))


def top_terms(vocab: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms, ties by term, with a 1-based rank."""
    order = [F.col("frequency").desc(), F.col("term").asc()]
    top = vocab.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "term", "frequency")


def vocabulary_array(vocab: DataFrame) -> DataFrame:
    """One row: every term sorted by code point, and how many there are.

    This puts the whole vocabulary in one row by design; the per-row features
    below never need it and join on the vocabulary table instead.
    """
    return vocab.agg(F.coalesce(F.sort_array(F.collect_list("term")),
                                F.array().cast("array<string>")).alias("terms"),
                     F.count(F.lit(1)).alias("size"))


def idf_weights(vocab: DataFrame, n_rows: int) -> DataFrame:
    """``term, doc_freq, idf = ln((N + 1) / (doc_freq + 1))``."""
    return vocab.select("term", "doc_freq",
                        F.log((F.lit(n_rows) + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def indexed_vocabulary(vocab: DataFrame, max_features: int | None = None) -> DataFrame:
    """``term, index``: 0-based by frequency descending, ties by term."""
    order = [F.col("frequency").desc(), F.col("term").asc()]
    if max_features is not None:
        top = vocab.orderBy(*order).limit(max_features)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = global_rank(vocab, order)
    return ranked.select("term", (F.col("rank") - 1).cast("int").alias("index"))


def _regroup_sorted(df: DataFrame, keep: list[str], key: str, value: str,
                    key_out: str, value_out: str) -> DataFrame:
    """Collects ``(key, value)`` pairs per row id into two aligned arrays
    sorted by key; pairs with a NULL key are left out."""
    pair = F.when(F.col(key).isNotNull(),
                  F.struct(F.col(key).alias("k"), F.col(value).alias("v")))
    grouped = df.groupBy(ROW_ID, *keep).agg(F.array_sort(F.collect_list(pair)).alias("_p"))
    return grouped.select(*keep, F.transform("_p", lambda p: p["k"]).alias(key_out),
                          F.transform("_p", lambda p: p["v"]).alias(value_out))


def count_vectors(df: DataFrame, vocab_index: DataFrame, tokens_col: str = "tokens",
                  keep: list[str] | None = None) -> DataFrame:
    """Per row: ``indices`` of its known tokens (ascending) and their ``counts``."""
    keep = keep or ["tweet_id"]
    rows = df.withColumn(ROW_ID, F.monotonically_increasing_id())
    exploded = rows.select(ROW_ID, *keep, F.explode_outer(term_counts(tokens_col)).alias("_tc"))
    exploded = exploded.select(ROW_ID, *keep, F.col("_tc.term").alias("term"),
                               F.col("_tc.n").cast("double").alias("count"))
    joined = exploded.join(vocab_index, "term", "left")
    return _regroup_sorted(joined, keep, "index", "count", "indices", "counts")


def presence(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens",
             keep: list[str] | None = None) -> DataFrame:
    """Per row: ``present`` = its distinct tokens found in the vocabulary, sorted.

    ``vocab`` has ``term`` and ``doc_freq``, as ``vocabulary_counts`` returns them;
    frequent terms are spread over many tasks.
    """
    keep = keep or ["tweet_id"]
    rows = df.withColumn(ROW_ID, F.monotonically_increasing_id())
    exploded = rows.select(ROW_ID, *keep, F.explode_outer(F.array_distinct(tokens_col)).alias("_t"))
    known = vocab.select(F.col("term").alias("_t"), "doc_freq", F.lit(True).alias("_known"))
    joined = lookup_join(exploded, known, "_t", "doc_freq")
    grouped = joined.groupBy(ROW_ID, *keep).agg(
        F.sort_array(F.collect_list(F.when(F.col("_known"), F.col("_t")))).alias("present"))
    return grouped.select(*keep, "present")


def hashed_features(df: DataFrame, tokens_col: str = "tokens", out: str = "features",
                    num_features: int = HASH_BUCKETS) -> DataFrame:
    """MLlib hashed term counts (MurmurHash3 x86 32-bit, seed 42, of the
    UTF-8 bytes, non-negative modulo ``num_features``)."""
    return HashingTF(inputCol=tokens_col, outputCol=out,
                     numFeatures=num_features).transform(df)


def sparse_parts(vector_col: str) -> Column:
    """A sparse ML vector as a struct with ``indices`` and ``values``."""
    return F.unwrap_udt(vector_col)


def hashed_term_counts(df: DataFrame, tokens_col: str = "tokens",
                       keep: list[str] | None = None) -> DataFrame:
    """``indices, counts`` of the hashed term counts of each row."""
    keep = keep or ["tweet_id"]
    hashed = hashed_features(df.select(*keep, tokens_col), tokens_col, "_tf")
    parts = sparse_parts("_tf")
    return hashed.select(*keep, parts["indices"].alias("indices"),
                         parts["values"].alias("counts"))


def tfidf_vocabulary(df: DataFrame, terms_col: str, max_features: int) -> tuple[dict, int]:
    """Top ``max_features`` terms by total count (ties by term) -> ``{term: idf}``.

    ``idf = ln((1 + N) / (1 + df)) + 1``. The map has at most ``max_features``
    entries, so it is small enough to travel with the plan as a literal.
    """
    n_rows = df.count()
    vocab = vocabulary_counts(df, terms_col)
    top = vocab.orderBy(F.col("frequency").desc(), F.col("term").asc()).limit(max_features)
    rows = top.select("term", "doc_freq").collect()
    idf = {r["term"]: math.log((1 + n_rows) / (1 + r["doc_freq"])) + 1.0 for r in rows}
    return idf, n_rows


def tfidf_terms(df: DataFrame, tokens_col: str = "tokens", out: str = "terms") -> DataFrame:
    """The TF-IDF terms of each row: runs of two or more word characters in
    the cleansed text (the tokens joined by spaces)."""
    return df.withColumn(out, terms_of(F.array_join(F.col(tokens_col), " ")))


def tfidf_vectorizer(idf: dict[str, float], terms_col: str = "terms",
                     out: str = "features") -> PipelineModel:
    """Fixed-vocabulary TF-IDF as MLlib stages: term counts over the sorted
    vocabulary (a hash lookup per term), times idf, scaled to unit length.

    The vocabulary has at most ``max_features`` terms, so it travels with the
    stages; everything runs map-side in the JVM.
    """
    vocab = sorted(idf)
    counts = CountVectorizerModel.from_vocabulary(vocab or [""], inputCol=terms_col,
                                                  outputCol="_tf")
    weigh = ElementwiseProduct(scalingVec=Vectors.dense([idf.get(t, 0.0) for t in vocab] or [0.0]),
                               inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
    return PipelineModel(stages=[counts, weigh, norm])


def tfidf_weights(df: DataFrame, idf: dict[str, float], terms_col: str = "terms",
                  terms_out: str = "terms", weights_out: str = "weights") -> DataFrame:
    """Unit-length TF-IDF of each row over the given vocabulary as two aligned
    arrays (terms ascending). Terms outside the vocabulary are ignored; a row
    with no vocabulary term gets two empty arrays. Adds ``features`` (the
    sparse vector) as well."""
    vocab = F.array(*[F.lit(t) for t in sorted(idf)]) if idf else F.array().cast("array<string>")
    vectors = tfidf_vectorizer(idf, terms_col).transform(df).drop("_tf", "_tfidf")
    parts = sparse_parts("features")
    return (vectors.withColumn("_parts", parts)
            .withColumn(terms_out, F.transform(F.col("_parts.indices"),
                                               lambda i: F.element_at(vocab, i + 1)))
            .withColumn(weights_out, F.col("_parts.values"))
            .drop("_parts"))


def label_index(df: DataFrame, label_col: str = "polarity") -> DataFrame:
    """``label, rows, label_index``: labels as text, most frequent first
    (index 0.0), ties by label text ascending.

    The aggregated side has one row per class, so the unpartitioned window
    works on a handful of rows.
    """
    counts = df.groupBy(F.col(label_col).cast("string").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select("label", "rows",
                         (F.row_number().over(order) - 1).cast("double").alias("label_index"))
