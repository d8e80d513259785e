"""Whitening of embeddings from exact integer statistics.

Components become integers. Each task cuts its rows' integers, shifted by the
smallest of their dimension, into bit planes and packs each plane across rows
into 64-bit words. The number of set bits that two planes share, weighted by
both planes' powers of two, adds up to the exact sum of products of two
dimensions. The tasks' sums are added as decimals, so the covariance doesn't
depend on how rows are dealt out, and it is centred as integers before the
eigenvectors are taken. What reaches the driver grows with the square of the
number of dimensions only, never with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.sources.tables import table_path

#: Rows whose planes are packed at once.
ROWS = 1 << 13
#: Scaled components from here on are as little use as infinite ones.
LARGEST = 1 << 40
#: Eigenvalues below this share of the largest are rounding, not variance.
LEAST_SHARE = 1e-13
EXACT = pa.decimal128(38, 0)
ADDED = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def scaled_integers(column: pa.Array, scale: int, offset: int) -> np.ndarray:
    """``floor(scale * c) + offset`` for a list column of equal lengths, a row each."""
    lists = column.cast(pa.list_(pa.float64()))
    return (np.floor(lists.flatten().to_numpy() * scale).astype(np.int64) + offset).reshape(len(lists), -1)


def bit_plane_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of any two columns, as Python integers.

    ``values`` holds integers of at most 2**41 in size.
    """
    low = values.min(axis=0)
    shifted = (values - low).astype(np.uint64)
    n, dims = shifted.shape
    planes = max(1, int(shifted.max()).bit_length())
    bits = (shifted.T[:, None, :] >> np.arange(planes, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    packed = np.packbits(bits.astype(np.uint8).reshape(dims * planes, n), axis=1)
    words = np.zeros((dims * planes, -(-packed.shape[1] // 8) * 8), np.uint8)
    words[:, :packed.shape[1]] = packed
    words = words.view(np.uint64)
    shared = np.zeros((dims * planes, dims * planes), np.int64)
    for i in range(dims * planes):
        shared[i, i:] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
    shared += np.triu(shared, 1).T
    kind = np.int64 if 2 * planes + n.bit_length() < 63 else object
    weights = np.array([1 << p for p in range(planes)], kind)
    by_plane = shared.reshape(dims, planes, dims, planes).astype(kind)
    products = ((by_plane * weights).sum(axis=3) * weights[:, None]).sum(axis=1).astype(object)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _moments(scale: int, offset: int):
    """Per task and number of dimensions: sums of products ``i, j``, and of components (``j`` -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                values = scaled_integers(batch.column(0).filter(pa.array(lengths == dims)), scale, offset)
                for start in range(0, len(values), ROWS):
                    part = values[start:start + ROWS]
                    n, sums, products = totals.get(dims, (0, 0, 0))
                    totals[dims] = [n + len(part), sums + part.sum(axis=0).astype(object),
                                    products + bit_plane_products(part)]
        for dims, (n, sums, products) in totals.items():
            i, j = np.triu_indices(dims)
            rows = np.concatenate([np.arange(dims), i]), np.concatenate([np.full(dims, -1), j])
            exact = [Decimal(x) for x in [*sums, *products[i, j]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(exact), dims), pa.int32()), pa.array(rows[0], pa.int32()),
                 pa.array(rows[1], pa.int32()), pa.array(exact, EXACT), pa.array(np.full(len(exact), n))],
                ["dims", "i", "j", "total", "n"])
    return run


class Axes:
    """Eigenvectors of the covariance of ``n`` integer vectors with the given exact sums."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, components: int):
        self.n, self.sums = n, sums
        centred = n * products - np.outer(sums, sums)
        covariance = np.array([[x / n ** 2 for x in row] for row in centred.tolist()], float)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1], vectors[:, ::-1]
        varies = values > max(values[0], 0) * LEAST_SHARE
        count = min(components, len(values))
        self.spread = np.where(varies, np.sqrt(np.where(varies, values, 1)), np.nan)[:count]
        trace = sum(centred[i, i] for i in range(len(sums))) / n ** 2
        self.explained = np.where(varies, values, 0)[:count] / trace if trace else np.full(count, np.nan)
        self.vectors = vectors[:, :count]

    def project(self, values: np.ndarray) -> tuple[list[Decimal], np.ndarray]:
        """Exact sums of squares of ``n * x - sums``, and the whitened components."""
        apart = self.n * int(np.abs(values).max(initial=0)) + max(abs(s) for s in self.sums)
        kind = np.int64 if apart ** 2 * len(self.sums) < 1 << 63 else object
        centred = values.astype(kind) * self.n - self.sums.astype(kind)
        squares = [Decimal(int(x)) for x in (centred * centred).sum(axis=1)]
        return squares, centred.astype(float) / self.n @ self.vectors / self.spread


def _whiten(axes: dict[int, Axes], scale: int, offset: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                picked = batch.filter(pa.array(lengths == dims))
                squares, whitened = axes[dims].project(scaled_integers(picked.column(1), scale, offset))
                bounds = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
                flat = pa.array(whitened.ravel(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [picked.column(0), pa.array(np.full(len(whitened), dims), pa.int32()),
                     pa.array(squares, EXACT), pa.ListArray.from_arrays(bounds, flat)],
                    ["others", "dims", "deviation", "whitened"])
    return run


def usable_vector(vector: str, scale: int = 1) -> Column:
    """Whether a vector has components, all of them finite numbers of a sane size."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def whiten(table: DataFrame, vector: str = "embedding", *, components: int = 8, scale: int = 1024,
           offset: int = 100_000) -> DataFrame:
    """``table`` with its vectors whitened: a row for each component, numbered by falling variance.

    Adds ``component``, ``n`` (vectors in the fit), ``deviation`` (exact sum of
    the squares of ``n * x - sum of x``), ``whitened``, ``explained`` (share of
    the variance) and ``identity_error`` (largest entry by which the whitened
    columns' covariance, measured on the result, differs from the identity),
    in place of any columns of these names.
    Vectors that are null or empty or have a null, non-finite or huge (2**40
    when scaled) component are left out. Vectors of each length are a fit of
    their own. Repeated rows count each time. A component without variance,
    as where all vectors are equal, has a null ``whitened``; if none varies,
    ``explained`` and ``identity_error`` are null too.
    """
    spark = table.sparkSession
    kept = [c for c in table.columns if c not in [vector, *ADDED]]
    rows = (table.where(usable_vector(vector, scale))
            .select(F.struct(*kept).alias("others"),
                    F.col(vector).cast("array<double>").alias("vector")))
    moments = (rows.select("vector").mapInArrow(
        _moments(scale, offset), "dims int, i int, j int, total decimal(38,0), n long")
        .groupBy("dims", "i", "j").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    axes = {}
    for dims in {r["dims"] for r in moments}:
        sums, products, n = np.zeros(dims, object), np.zeros((dims, dims), object), 0
        for r in moments:
            if r["dims"] == dims and r["j"] < 0:
                sums[r["i"]], n = int(r["total"]), r["n"]
            elif r["dims"] == dims:
                products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["total"])
        axes[dims] = Axes(n, sums, products, components)

    others = rows.schema["others"].dataType.simpleString()
    result = rows.mapInArrow(_whiten(axes, scale, offset),
                             f"others {others}, dims int, deviation decimal(38,0), whitened array<double>")
    written = stored(result, "whitened")
    width = max([len(a.spread) for a in axes.values()], default=0)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    at = lambda i: F.get("whitened", F.lit(i))
    measured = written.groupBy("dims").agg(
        F.count("*").alias("n"), *[F.avg(at(i)).alias(f"m{i}") for i in range(width)],
        *[F.avg(at(i) * at(j)).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    errors = {}
    for r in measured:
        apart = [abs(r[f"p{i}_{j}"] - r[f"m{i}"] * r[f"m{j}"] - (i == j)) for i, j in pairs
                 if r[f"p{i}_{j}"] is not None]
        errors[r["dims"]] = max(apart, default=None)
    fits = spark.createDataFrame(
        [(dims, a.n, errors.get(dims), [None if np.isnan(x) else float(x) for x in a.explained])
         for dims, a in axes.items()], "dims int, n long, identity_error double, explained array<double>")
    # One row for each length of vectors.
    each = written.join(F.broadcast(fits), "dims").select(
        "*", F.posexplode("whitened").alias("_at", "_value"))
    return each.select(
        *[F.col("others").getField(c).alias(c) for c in kept],
        (F.col("_at") + 1).alias("component"), "n", "deviation", F.col("_value").alias("whitened"),
        F.get("explained", F.col("_at")).alias("explained"), "identity_error")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding.

    ``deviation`` is null where the exact sum doesn't fit into 64 bits, which
    takes many millions of rows.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return whiten(table).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
