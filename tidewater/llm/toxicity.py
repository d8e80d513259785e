"""Toxic passages by maximum-scoring segments over token log-odds.

Tokens are hashed into a fixed number of buckets. The number of labelled toxic
and clean documents that have one, with a Dirichlet prior taken from all
documents, gives each bucket a log-odds score; only what stands out from its
own uncertainty counts in favour of toxicity, and every other token costs a
little. A linear scan of each text then finds all maximal segments, the
stretches that score higher than any part of them or any extension.

How high segments get by chance follows an extreme-value distribution, whose
scale comes from the token frequencies. A passage is significant if its score is
unlikely for a text of that length. The evidence of a document's passages is
turned into a probability with labelled documents that took no part in the
counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import LOWER_CASE, find_words, span_hashes, text_groups
from tidewater.sources.tables import table_path

BUCKETS = 1 << 20
#: Bytes between tokens: everything in ASCII that isn't a letter.
BETWEEN = np.zeros(256, bool)
BETWEEN[:128] = True
BETWEEN[65:91] = BETWEEN[97:123] = False
#: Weight of the prior, as a multiple of all counts in toxic documents.
PRIOR = 2.0
#: What a token costs that doesn't speak for toxicity.
COST = 0.2
#: Standard errors that a token's log-odds must exceed.
CERTAINTY = 2.5
#: Chance of a passage in a clean text under which it is significant.
SIGNIFICANCE = 0.01
LOW, HIGH, BINS_PER_UNIT = -12.0, 60.0, 4
#: Evidence of a text in which nothing speaks for toxicity, however short it is.
NONE = -8.0


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token, and where each text's tokens begin."""
    folded = texts._replace(data=LOWER_CASE[texts.data])
    words = find_words(folded, BETWEEN)
    hashes = span_hashes(folded.data, words.starts, words.ends)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), words.bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per bucket over a whole partition: all, toxic and clean ones."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(0).fill_null(-1).to_numpy()
        for texts in text_groups(batch.column(1)):
            buckets, bounds = _tokens(texts)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            owner, buckets = np.divmod(np.unique(owner * BUCKETS + buckets), BUCKETS)
            label = toxic[texts.first + owner]
            for row, part in enumerate((buckets, buckets[label == 1], buckets[label == 0])):
                counts[row] += np.bincount(part, minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    for start in range(0, len(used), 100_000):
        part = used[start:start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, counts[:, part])],
                                         ["bucket", "n", "toxic", "clean"])


def token_scores(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Score of each bucket, and the rate at which chance scores become rare.

    ``counts`` has one row each for all, toxic and clean texts.
    """
    every, toxic, clean = counts.astype(float)
    share = (every + 1e-3) / (every + 1e-3).sum()
    weight = PRIOR * toxic.sum() + 1
    prior = weight * share
    odds = []
    for seen in (toxic, clean):
        total = seen.sum() + weight
        odds.append(np.log((seen + prior) / (total - seen - prior)))
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    sure = odds[0] - odds[1] - CERTAINTY * error
    scores = np.where(sure > 0, sure, -COST)
    # The positive solution of E[exp(rate * score)] = 1; there is none if nothing scores.
    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        above = (share * np.exp(np.minimum(middle * scores, 600))).sum() > 1
        low, high = (low, middle) if above else (middle, high)
    return scores.astype(np.float32), high


def maximal_segments(places: list[int], before: list[float], after: list[float]) -> list[list]:
    """All maximal scoring segments as [first, last, sum before, sum after].

    Takes the tokens that score above zero, with the running sums before and
    after each. Every segment knows the nearest earlier one that starts from a
    lower sum, so none is passed over twice and the scan is linear.
    """
    found: list[list] = []
    lower: list[int] = []
    for place, low, high in zip(places, before, after, strict=True):
        segment, at = [place, place, low, high], len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= segment[2]:
                at = lower[at]
            if at < 0 or found[at][3] >= high:
                break
            segment = [found[at][0], place, found[at][2], high]
            left = lower[at]
            del found[at:], lower[at:]
            at = left
        found.append(segment)
        lower.append(at)
    return found


def _score(scores: np.ndarray, rate: float):
    """Replaces the last column, the text, by its passages and their evidence."""
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, passages = [], []
            for texts in text_groups(batch.column(batch.num_columns - 1)):
                buckets, bounds = _tokens(texts)
                values = scores[buckets].astype(float)
                sums = np.concatenate([[0.0], np.cumsum(values)])
                hits = np.flatnonzero(values > 0)
                edges = np.searchsorted(hits, bounds)
                for i in range(len(bounds) - 1):
                    at = hits[edges[i]:edges[i + 1]]
                    chance = np.log(max(bounds[i + 1] - bounds[i], 1))
                    segments = maximal_segments(at.tolist(), sums[at].tolist(), sums[at + 1].tolist())
                    rated = [(a - int(bounds[i]), b - int(bounds[i]), rate * (high - low) - chance)
                             for a, b, low, high in segments]
                    sure = [r for r in rated if -np.expm1(-np.exp(-r[2])) < SIGNIFICANCE]
                    evidence.append(sum(r[2] for r in sure)
                                    or max((r[2] for r in rated), default=NONE))
                    passages.append([dict(zip(("first", "last", "score"), r, strict=True)) for r in sure])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(evidence, pa.float64()), pa.array(passages, passage)],
                [*batch.schema.names[:-1], "evidence", "passages"])
    return run


def _calibrated(judged: DataFrame) -> Column:
    """Probability as a logistic function of the evidence, fitted to ``toxic`` in ``judged``.

    A fixed number of bins comes back to the driver.
    """
    evidence = F.greatest(F.lit(LOW), F.least(F.lit(HIGH), F.col("evidence")))
    bins = (judged.groupBy(F.round(evidence * BINS_PER_UNIT).alias("bin"))
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect())
    x = np.array([[1.0, row["bin"] / BINS_PER_UNIT] for row in bins]).reshape(-1, 2)
    n = np.array([row["n"] for row in bins], float)
    toxic = np.array([row["toxic"] for row in bins], float)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (toxic - n * p) - 1e-3 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, gradient), -1, 1)
    return 1 / (1 + F.exp(-(F.lit(float(weights[0])) + F.lit(float(weights[1])) * evidence)))


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", *,
                   max_labels: int = 200_000, calibration_share: float = 0.25) -> DataFrame:
    """``key``, ``score`` (probability), ``evidence`` and ``passages`` of every row of ``docs``.

    ``labels`` has ``key`` and ``toxic`` (0 or 1); at most ``max_labels`` of them,
    picked by hash, are used, ``calibration_share`` of those for the
    probability and the others for the token scores. Token frequencies come
    from all documents. ``passages`` lists the significant ones: their first and
    last token (runs of letters) and how far they exceed chance.

    Texts without any token that speaks for toxicity, null and empty ones among
    them, share one low evidence. Null labels are left out; of several labels of a key the highest
    counts. Repeated rows keep a row each.
    """
    order = F.xxhash64(key, F.lit("toxicity"))
    picked = stored(labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1))
                    .groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(order, key).limit(max_labels)
                    .withColumn("_fit", F.pmod(F.xxhash64(key), F.lit(1000)) >= 1000 * calibration_share),
                    "toxic-labels")
    fit = F.broadcast(picked.where("_fit").select(key, "toxic"))
    counted = (docs.select(key, text).join(fit, key, "left").select("toxic", text)
               .mapInArrow(_count, "bucket long, n long, toxic long, clean long")
               .groupBy("bucket").agg(F.sum("n"), F.sum("toxic"), F.sum("clean")).toArrow())
    counts = np.zeros((3, BUCKETS), np.int64)
    for row in range(3):
        counts[row, counted.column(0).to_numpy()] = counted.column(row + 1).to_numpy()

    kind = docs.schema[key].dataType.simpleString()
    rated = stored(docs.select(key, text).mapInArrow(
        _score(*token_scores(counts)), f"`{key}` {kind}, evidence double, "
        "passages array<struct<first: long, last: long, score: double>>"), "toxic-passages")
    score = _calibrated(rated.select(key, "evidence").join(F.broadcast(picked.where("not _fit")), key))
    return rated.select(key, score.alias("score"), "evidence", "passages")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    return score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "passages")
