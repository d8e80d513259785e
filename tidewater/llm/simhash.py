"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes say. Fingerprints within a few bits of each other are found
with structured bit masks: for a radius r there are 2**(r + 1) - 1 masks, laid
out so that any r bits are missed entirely by at least one of them. Two
fingerprints within the radius therefore agree under some mask and meet in
that mask's table; none is missed. Only one row per distinct fingerprint
enters the tables, however many copies it stands for, and a bucket gives a
spanning tree of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import connected_components
from tidewater.llm.tables import row_key, stored
from tidewater.llm.words import LOWER_CASE, find_words, text_groups
from tidewater.sources.tables import table_path

BITS = 64
SEED = 42


def _majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint for each range of hashes: the bits set in over half of them."""
    prints = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        counts = np.diff(bounds)[full]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), bounds[full],
                                   dtype=np.int64)
            prints[full] |= (2 * ones > counts).astype(np.uint64) << np.uint64(bit)
    return prints


def _shingles(texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of the texts, and where each text's shingles begin."""
    words = find_words(texts)
    starts, ends = words.starts, words.ends
    # The words again, lower-cased and joined by single spaces.
    inside = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    keep = np.cumsum(inside)[:-1] > 0
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 32, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[at + sizes] = False
    joined[letters] = LOWER_CASE[texts.data[keep]]
    # Texts shorter than a shingle give one of all their words.
    per_text = np.diff(words.bounds)
    counts = np.where(per_text > 0, np.maximum(per_text - length + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], counts)
    last = np.minimum(first + length, np.repeat(words.bounds[1:], counts)) - 1
    data = joined.tobytes()
    hashes = [xxh64_intdigest(data[i:j], SEED)
              for i, j in zip(at[first].tolist(), (at + sizes)[last].tolist(), strict=True)]
    return np.array(hashes, np.uint64), bounds


def _fingerprints(length: int):
    """Replaces the last column, the text, by its fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_majority(*_shingles(texts, length))
                      for texts in text_groups(batch.column(batch.num_columns - 1))]
            column = np.concatenate([*prints, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(column)],
                                             [*batch.schema.names[:-1], "print"])
    return run


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 shingle_words: int = 4) -> DataFrame:
    """``row`` (the row's key), ``key`` and ``print`` (64 bits as a long) of every row.

    Letters A-Z count as lower case. A null text, like one without words, has
    fingerprint 0.
    """
    picked = docs.select(row_key(key, text).alias("row"), F.col(key), F.col(text).alias("_text"))
    kind = picked.schema[key].dataType.simpleString()
    return picked.mapInArrow(_fingerprints(shingle_words), f"row long, `{key}` {kind}, print long")


def covering_masks(radius: int) -> list[int]:
    """2**(radius + 1) - 1 bit masks; any ``radius`` bits lie outside one of them.

    Bit i is labelled with a non-zero vector of radius + 1 bits; the mask of a
    vector v holds the bits whose label has an odd number of ones in common
    with v. Some v has an even number in common with any ``radius`` labels.
    """
    count = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if (v & (1 + bit % count)).bit_count() % 2)
            for v in range(1, count + 1)]


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect whatever all such links connect.

    Each print is compared with those that nothing has reached yet, so a dense
    group costs about one comparison per print and gives one link less than it
    has prints.
    """
    links: list[tuple[int, int]] = []
    rest = prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count(rest ^ node) <= radius
            if near.any():
                found = rest[near]
                links += [(int(node), int(other)) for other in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _bucket_links(radius: int):
    """Links inside each bucket; rows come sorted by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                buckets = np.concatenate([buckets, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            edges = np.flatnonzero(np.diff(buckets)) + 1
            done = len(buckets) if batch is None else int(edges[-1]) if len(edges) else 0
            bounds = np.concatenate([[0], edges[edges < done], [done]])
            links: list[tuple[int, int]] = []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                links += spanning_links(prints[bounds[i]:bounds[i + 1]], radius)
            buckets, prints = buckets[done:], prints[done:]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct values of ``print`` within ``max_bits`` bits."""
    tables = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(_signed(mask))))
                       for i, mask in enumerate(covering_masks(max_bits))])
    return (prints.select(F.explode(tables).alias("bucket"), "print")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(max_bits), "a long, b long"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", *,
                   shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``row``, ``key``, ``print``, ``group`` and ``component`` of every row of ``docs``.

    ``group`` is the smallest fingerprint of the row's near-duplicate group.
    ``component`` is the smallest non-null key reachable over fingerprints that
    differ in at most ``max_bits`` bits; it is null only if no row of the group
    has a key. Texts without words have fingerprint 0 and link like any other.
    Repeated rows keep a row each.
    """
    rows = stored(fingerprints(docs, text, key, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min(key).alias("first")), "distinct-prints")
    groups = connected_components(link_fingerprints(distinct, max_bits))
    placed = stored(distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("component", F.coalesce("component", "print")), "print-groups")
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    labels = stored(placed.select("print", "component").join(firsts, "component")
                    .select("print", F.col("component").alias("group"),
                            F.col("first").alias("component")), "print-labels")
    return rows.join(labels, "print").select("row", key, "print", "group", "component")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", *,
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the row of the smallest key of each near-duplicate group alone.

    Of repeated rows one stays. A group whose rows all lack a key keeps one.
    """
    groups = simhash_groups(docs, text, key, shingle_words=shingle_words, max_bits=max_bits)
    first = (groups.where(F.col(key).eqNullSafe(F.col("component")))
             .groupBy("group").agg(F.min("row").alias("_row")))
    return (docs.withColumn("_row", row_key(key, text)).join(first, "_row", "left_semi")
            .dropDuplicates(["_row"]).drop("_row"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
