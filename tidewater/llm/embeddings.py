"""Near-duplicate embeddings: a navigable graph per shard, every shard queried.

Equal vectors count as one that stands for all of them. The distinct vectors
are dealt into shards of bounded size, each with a graph of its own, and all of
them, in blocks, are looked up in every shard. Beams widen until an audit
against a full scan finds enough of the nearest neighbours, linked or not; if
none does before a full scan is cheaper, the whole block is compared with the full shard. So is a
vector whose whole beam is linked, as it may have more links than that.
Links are checked in double precision. A task returns how many links each
vector has and one link less than a group has members, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.graph_index import BATCH, build, search
from tidewater.llm.tables import row_key, stored
from tidewater.sources.tables import table_path

SHARD_VECTORS = 100_000
LEAST_SHARDS = 8
BLOCK_VECTORS = 4096
FIRST_BEAM = 16
WIDEST_BEAM = 256
AUDITED = 128
#: Neighbours of each audited vector that a search should find, and more if more are linked.
NEAREST = 10
RECALL = 0.98
#: A full scan compares at least this many vectors in the time a search takes for one.
SCAN_GAIN = 16
#: Room for the rounding of single precision in the search.
MARGIN = 1e-4
#: By how much the same cosine may differ between the search and a full scan.
ROUNDING = 1e-6
#: Vectors in one row of a packed shard or block.
STRIP_VECTORS = 8192
STRIP = pa.schema([("dim", pa.int32()), ("part", pa.int32()), ("strip", pa.int32()), ("ids", pa.binary()),
                   ("copies", pa.binary()), ("vectors", pa.binary()), ("graph", pa.list_(pa.binary()))])
PACKED = "dim int, part int, strip int, ids binary, copies binary, vectors binary, graph array<binary>"
#: Blocks that are looked up in a shard each time it is loaded.
TURN_BLOCKS = 16
#: Partitions a group of vectors, as groups differ in how long they take and small ones would share a task.
SPREAD = 4
MOST_PARTITIONS = 4096
#: Pairs of vectors that a full scan compares at once, and that are checked in double precision at once.
COMPARED = 4_000_000
CHECKED = 50_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _pack(with_graph: bool):
    """A group of vectors in strips of bounded size, with their part of each level of the graph if asked for."""
    def run(rows: pa.Table) -> pa.Table:
        ids = rows["node"].to_numpy()
        order = np.argsort(ids)  # ids are hashes, so this order is random but repeatable
        dim, part = rows["dim"][0].as_py(), rows["part"][0].as_py()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)[order]
        vectors = vectors.astype("<f4" if vectors.dtype == np.float32 else "<f8", copy=False)
        ids, copies = ids[order], rows["copies"].to_numpy()[order]
        levels = build(_unit(vectors).astype(np.float32)) if with_graph else []
        cut = [slice(i, i + STRIP_VECTORS) for i in range(0, len(ids), STRIP_VECTORS)]
        values = {"dim": [dim] * len(cut), "part": [part] * len(cut), "strip": range(len(cut)),
                  **{name: [column[c].tobytes() for c in cut]
                     for name, column in (("ids", ids), ("copies", copies), ("vectors", vectors))},
                  "graph": [[level[c].astype("<i4").tobytes() for level in levels] for c in cut]}
        return pa.table({f.name: pa.array(values[f.name], f.type) for f in STRIP})
    return run


def link_slices(shard: np.ndarray, levels: list[np.ndarray], queries: np.ndarray,
                least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and ``shard`` (unit vectors) whose cosine is at least ``least``.

    They come in slices: the links of a large dense group are never held together.
    """
    vectors, wanted = shard.astype(np.float32), queries.astype(np.float32)
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    widest = min(WIDEST_BEAM, len(vectors))
    scanned = max(1, COMPARED // len(vectors))
    linked, truth = [], []
    for start in range(0, len(audited), scanned):
        score = wanted[audited[start:start + scanned]] @ vectors.T
        linked.append((score >= least - MARGIN).sum(axis=1))
        truth.append(-np.sort(-np.partition(score, -widest, axis=1)[:, -widest:], axis=1))
    linked, truth = np.concatenate(linked), np.concatenate(truth)

    def enough(beam: int) -> bool:
        expected = np.clip(linked, min(NEAREST, widest), min(beam, widest))
        farthest = np.take_along_axis(truth, expected[:, None] - 1, 1)
        hits = (search(vectors, levels, wanted[audited], beam)[1] >= farthest - ROUNDING).sum(axis=1)
        return np.minimum(hits, expected).sum() >= RECALL * expected.sum()

    def checked(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(a), CHECKED):
            x, y = a[i:i + CHECKED], b[i:i + CHECKED]
            exact = np.einsum("ij,ij->i", queries[x], shard[y]) >= least
            yield x[exact], y[exact]

    beam = FIRST_BEAM
    while not (passed := enough(beam)):
        beam *= 2
        if beam > WIDEST_BEAM or beam * levels[-1].shape[1] * SCAN_GAIN > len(vectors):
            break
    full = np.ones(len(queries), bool)
    for start in range(0, len(queries) if passed else 0, BATCH):
        found, score = search(vectors, levels, wanted[start:start + BATCH], beam)
        near = score >= least - MARGIN
        full[start:start + BATCH] = near.all(axis=1)
        i, j = np.nonzero(near & ~near.all(axis=1)[:, None])
        yield from checked(start + i, found[i, j])
    rest = np.flatnonzero(full)
    for start in range(0, len(rest), scanned):
        i, j = np.nonzero(wanted[rest[start:start + scanned]] @ vectors.T >= least - MARGIN)
        yield from checked(rest[start + i], j)


def find_links(shard: np.ndarray, levels: list[np.ndarray], queries: np.ndarray,
               least: float) -> tuple[np.ndarray, np.ndarray]:
    """All slices of ``link_slices`` together."""
    none = np.zeros(0, np.int64)
    a, b = zip((none, none), *link_slices(shard, levels, queries, least), strict=True)
    return np.concatenate(a), np.concatenate(b)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of the nodes ``a`` and ``b``; ``root`` names each node's group by one of its nodes."""
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


class Shard:
    """Vectors with their graph, put together from strips."""

    def __init__(self, strips: list[dict]):
        read = lambda name, kind: np.frombuffer(b"".join(s[name] for s in strips), kind)
        self.ids, self.copies = read("ids", "<i8"), read("copies", "<i8")
        dim = strips[0]["dim"]
        self.vectors = _unit(_numbers(read("vectors", np.uint8), len(self.ids) * dim).reshape(-1, dim))
        levels = [b"".join(level) for level in zip(*(s["graph"] for s in strips), strict=True)]
        width = len(levels[-1]) // 4 // len(self.ids)
        self.levels = [np.frombuffer(x, "<i4").reshape(-1, width) for x in levels]

    def links(self, ids: np.ndarray, queries: np.ndarray, least: float) -> pa.RecordBatch:
        """``node, root, n_links`` of every vector on either side that has a link."""
        every = np.concatenate([ids, self.ids])
        root, counts = np.arange(len(every)), np.zeros(len(every), np.int64)
        hit = np.zeros(len(every), bool)
        for a, b in link_slices(self.vectors, self.levels, queries, least):
            other = ids[a] != self.ids[b]
            a, b = a[other], b[other]
            np.add.at(counts, a, self.copies[b])
            hit[a] = hit[len(ids) + b] = True
            _merge(root, a, len(ids) + b)
        low = every.copy()
        np.minimum.at(low, root, every)
        return pa.RecordBatch.from_arrays([pa.array(c[hit]) for c in (every, low[root], counts)],
                                          ["node", "root", "n_links"])


def _numbers(data: np.ndarray, count: int) -> np.ndarray:
    return data.view("<f4" if data.nbytes == 4 * count else "<f8")


def _query(least: float):
    """Links of each block in the shard whose strips come before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, strips, shard = None, [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                if place != (place := (row["dim"], row["shard"], row["turn"])):
                    strips, shard = [], None
                if not row["asks"]:
                    strips.append(row)
                    continue
                if strips:
                    strips, shard = [], Shard(strips)
                if shard:
                    ids = np.frombuffer(row["ids"], "<i8")
                    vectors = _numbers(np.frombuffer(row["vectors"], np.uint8), len(ids) * row["dim"])
                    yield shard.links(ids, _unit(vectors.reshape(len(ids), -1)), least)
    return run


def link_embeddings(table: DataFrame, vector: str = "embedding", key: str = "vec_id", *,
                    least: float = 0.95) -> DataFrame:
    """``key``, ``n_links`` (other rows whose cosine is at least ``least``) and ``component``
    (smallest key reachable over links, itself included) of every row of ``table``.

    Null, empty and zero vectors and those with null or non-finite components
    have no links. Vectors of different lengths don't link. Repeated rows are
    copies of each other and link. A null key never names a component.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = stored(table.select(F.col(key).alias("key"), F.when(usable, row_key(vector)).alias("node"),
                               F.when(usable, F.col(vector)).alias("vector")), "vectors")
    distinct = stored(rows.where("node is not null").groupBy("node")
                      .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"),
                           F.min("key").alias("first")).withColumn("dim", F.size("vector")),
                      "distinct-vectors")
    count = distinct.count()
    shards = max(LEAST_SHARDS, math.ceil(count / SHARD_VECTORS))

    def packed(parts: int, seed: int, graph: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(parts)).cast("int")
        return (distinct.select("dim", part.alias("part"), "node", "copies", "vector")
                .repartition(min(SPREAD * parts, MOST_PARTITIONS), "dim", "part").groupBy("dim", "part")
                .applyInArrow(_pack(graph), PACKED))

    index = stored(packed(shards, 1, True), "vector-graphs")
    n_blocks = math.ceil(max(count, 1) / BLOCK_VECTORS)
    blocks = stored(packed(n_blocks, 2, False), "vector-blocks")
    turns = math.ceil(n_blocks / TURN_BLOCKS)

    def placed_by(shard: Column, turn: Column, asks: bool, rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", shard).withColumn("turn", turn).withColumn("asks", F.lit(asks))

    # A task reads a shard, strip by strip, and then the blocks to look up in it, one at a time.
    held = placed_by(F.col("part"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))), False, index)
    asked = placed_by(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.col("part") % turns, True, blocks)
    place = ["dim", "shard", "turn"]
    partitions = min(SPREAD * shards * turns, MOST_PARTITIONS)
    links = stored(held.unionByName(asked).repartition(partitions, *place).sortWithinPartitions(*place, "asks", "strip")
                   .mapInArrow(_query(least), "node long, root long, n_links long"), "vector-links")

    groups = connected_components(links.select("node", "root"), "node", "root")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = stored(distinct.select("node", "copies", "first").join(counts, "node", "left")
                    .join(groups, "node", "left")
                    .select("node", F.coalesce("component", "node").alias("group"), "first",
                            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                    "vector-groups")
    firsts = placed.groupBy("group").agg(F.min("first").alias("component"))
    labels = stored(placed.join(firsts, "group").select("node", "n_links", "component"), "vector-labels")
    return rows.select("key", "node").join(labels, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "key").alias("component"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of a group is kept."""
    linked = link_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return linked.select("vec_id", "n_links", F.col("component").alias("component_id"),
                         F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
