"""Hard negatives for training embeddings: rows of another label that score
close to, but below, an anchor's positives.

Scores are exact integer inner products. Several candidates' components,
raised above zero by a bias, lie in separate fields of one wide integer, so one
multiplication by an anchor's component serves them all. The sums never leave
their field: dimensions are taken in stretches short enough for that. The wide
integers are held in double-precision numbers, exact up to 53 bits, for which
matrix products are fastest.

Candidates are dealt into shards and anchors into slices, both of bounded
size. Every pair of a shard and a slice is one piece of work; a task loads the
shard once and streams the slice's anchors past it. A piece returns each
anchor's best few rows, never its scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.whitening import scaled_integers
from tidewater.sources.tables import table_path

#: Bits that a double holds exactly.
WIDE = 53
#: Components have to stay below this once scaled.
LARGEST = 1 << 24
SHARD_BYTES = 64 << 20
SLICE_BYTES = 64 << 20
LEAST_SHARDS = 12
#: Scores held at once.
SCORES = 1 << 22


class PackedCandidates:
    """Candidate rows packed for exact products with rows of nonnegative integers up to ``top``."""

    def __init__(self, values: np.ndarray, top: int):
        self.count, self.dims = values.shape
        self.bias = -int(values.min(initial=0))
        self.sums = values.sum(axis=1)
        most = max(1, top * (int(values.max(initial=0)) + self.bias))
        self.fields = max(1, WIDE // max(1, (most * min(self.dims, 64)).bit_length()))
        self.width = WIDE // self.fields
        self.stretch = max(1, ((1 << self.width) - 1) // most)
        raised = np.zeros((-(-self.count // self.fields) * self.fields, self.dims), np.int64)
        raised[:self.count] = values + self.bias
        shifts = np.int64(self.width) * np.arange(self.fields)
        packed = (raised.reshape(self.fields, -1, self.dims) << shifts[:, None, None]).sum(axis=0)
        self.packed = packed.T.astype(float)

    def scores(self, anchors: np.ndarray, bias: int) -> np.ndarray:
        """Inner products of ``anchors`` with all candidates; ``anchors + bias`` is in 0 to ``top``."""
        total = np.zeros((len(anchors), self.fields, self.packed.shape[1]), np.int64)
        raised = (anchors + bias).astype(float)
        for d in range(0, self.dims, self.stretch):
            wide = (raised[:, d:d + self.stretch] @ self.packed[d:d + self.stretch]).astype(np.int64)
            for f in range(self.fields):
                total[:, f] += (wide >> (f * self.width)) & ((1 << self.width) - 1)
        total = total.reshape(len(anchors), -1)[:, :self.count]
        # sum (a + A)(x + X) = sum ax + X sum a + A sum x + dims A X
        total -= self.bias * anchors.sum(axis=1)[:, None] + (bias * self.sums + self.dims * bias * self.bias)
        return total


def best_rows(scores: np.ndarray, usable: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest usable scores of each row; equal ones by smaller id."""
    held = np.where(usable, scores, np.iinfo(np.int64).min)
    if k < held.shape[1]:
        least = np.partition(held, -k, axis=1)[:, -k][:, None]
        usable = usable & (held >= least)
    row, column = np.nonzero(usable)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _positives(k: int):
    def pick(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
        other = ids[None, :] != batch["id"].to_numpy()[:, None]
        row, column = best_rows(scores, same & other, ids, k)
        yield row, np.zeros(len(row), np.int64), column
    return pick


def _negatives(k: int, least: int, most: int):
    def pick(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
        bounds = batch["positives"].offsets.to_numpy()
        levels = batch["positives"].values.to_numpy()
        for i in range(int(np.diff(bounds).max(initial=0))):
            has = np.flatnonzero(np.diff(bounds) > i)
            level = levels[bounds[has] + i]
            held = scores[has]
            close = (100 * held >= least * level[:, None]) & (100 * held <= most * level[:, None])
            row, column = best_rows(held, close & ~same[has], ids, k)
            yield has[row], level[row], column
    return pick


def _match(pick, scale: int, top: int):
    """Per piece of work: its candidates come first, then its anchors, whose components reach ``top``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, parts, shard = None, [], None
        for batch in batches:
            pieces = batch["piece"].to_numpy()
            edges = np.flatnonzero(np.append(True, pieces[1:] != pieces[:-1])) if len(pieces) else []
            for start, end in zip(edges, [*edges[1:], len(pieces)], strict=True):
                if pieces[start] != piece:
                    piece, parts, shard = pieces[start], [], None
                rows = batch.slice(start, end - start)
                anchors = rows["is_anchor"]
                candidates = rows.filter(pa.compute.invert(anchors))
                if len(candidates):
                    parts.append((candidates["id"].to_numpy(), candidates["label"].to_numpy(),
                                  scaled_integers(candidates["vector"], scale, 0).astype(np.int32)))
                rows = rows.filter(anchors)
                if not len(rows) or not parts:
                    continue
                if shard is None:
                    ids, labels, values = (np.concatenate(x) for x in zip(*parts, strict=True))
                    parts, shard = [None], (ids, labels, PackedCandidates(values.astype(np.int64), 2 * top))
                yield from _scored(rows, shard, pick, scale, top)
    return run


def _scored(rows: pa.RecordBatch, shard: tuple, pick, scale: int, top: int) -> Iterator[pa.RecordBatch]:
    ids, labels, packed = shard
    step = max(1, SCORES // len(ids))
    for start in range(0, len(rows), step):
        part = rows.slice(start, step)
        scores = packed.scores(scaled_integers(part["vector"], scale, 0), top)
        same = part["label"].to_numpy()[:, None] == labels[None, :]
        for row, level, column in pick(scores, same, ids, part):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["id"].to_numpy()[row]), pa.array(level), pa.array(ids[column]),
                 pa.array(scores[row, column])], ["anchor", "level", "id", "score"])


def mine_hard_negatives(table: DataFrame, anchor: Column, vector: str = "embedding", key: str = "vec_id",
                        label: str = "label", *, scale: int = 256, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of ``floor(scale * component)``. The positives
    of an anchor (a row for which ``anchor`` holds) are its ``positives`` best
    other rows of its label; their negatives are the best ``negatives`` rows of
    other labels that score from ``least`` to ``most`` per cent of the positive.
    Higher scores come first, ties by smaller key. Keys and labels are integers.

    Rows take no part if key, label or vector is null, if the vector is empty
    or a component is null, non-finite or reaches 2**24 when scaled. Rows that
    share a key count once, as the one that sorts first. Only vectors of equal
    length meet. An anchor without positives or negatives has no row.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - 1))
    usable = F.coalesce((F.size(vector) > 0) & good, F.lit(False)) & F.col(key).isNotNull() & F.col(label).isNotNull()
    first = F.min(F.struct(F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"), anchor.alias("is_anchor")))
    rows = stored(table.where(usable).groupBy(F.col(key).cast("long").alias("id")).agg(first.alias("r"))
                  .select("id", "r.*"), "candidates")
    largest = F.array_max(F.transform("vector", lambda x: F.ceil(F.abs(x) * scale)))
    sizes = rows.agg(F.sum(F.size("vector")), F.sum(F.when(F.col("is_anchor"), F.size("vector"))),
                     F.max(F.when(F.col("is_anchor"), largest))).first()
    shards = max(LEAST_SHARDS, math.ceil(8 * (sizes[0] or 0) / SHARD_BYTES))
    slices = max(1, math.ceil(8 * (sizes[1] or 0) / SLICE_BYTES))

    def dealt(df: DataFrame, is_anchor: bool, extra: Column) -> DataFrame:
        """A copy of each candidate for every slice, and of each anchor for every shard."""
        own, others = (slices, shards) if is_anchor else (shards, slices)
        mine = F.pmod(F.xxhash64("id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        split = df.select("id", "label", "vector", extra.alias("positives"), mine.alias("mine"), other.alias("other"))
        shard, slice_ = ("other", "mine") if is_anchor else ("mine", "other")
        return split.select(F.xxhash64(F.size("vector"), F.col(shard), F.col(slice_)).alias("piece"),
                            F.lit(is_anchor).alias("is_anchor"), "id", "label", "vector", "positives")

    def best(anchors: DataFrame, extra: Column, pick, k: int, name: str) -> DataFrame:
        found = (dealt(rows, False, F.array().cast("array<long>")).union(dealt(anchors, True, extra))
                 .repartition("piece").sortWithinPartitions("piece", "is_anchor")
                 .mapInArrow(_match(pick, scale, int(sizes[2] or 0) + 1), "anchor long, level long, id long, score long"))
        order = Window.partitionBy("anchor", "level").orderBy(F.desc("score"), "id")
        return stored(stored(found, name).withColumn("rank", F.row_number().over(order))
                      .where(F.col("rank") <= k), f"best-{name}")

    anchors = rows.where("is_anchor")
    near = best(anchors, F.array().cast("array<long>"), _positives(positives), positives, "positives")
    levels = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("levels"))
    far = best(anchors.join(levels, "id"), F.col("levels"), _negatives(negatives, least, most), negatives,
               "negatives")
    pairs = near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("level"))
    return pairs.join(far, ["anchor", "level"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("level").alias("positive_score"), F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings.

    A seventh of the labels is moved on by one first, so that labels and
    vectors don't agree everywhere.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.select("vec_id", "embedding", moved.alias("label")),
                               F.col("vec_id") % 100 == 0)
