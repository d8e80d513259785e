"""Removal of long byte strings that an earlier document already has.

1. In every window of ``length`` bytes, the phrase with the smallest hash names
   the window. Windows in a row with one phrase are one context. Equal windows
   share their phrase, so text whose phrases no other document has is done with.
2. A context that an earlier document has whole is traced to the first such
   document. Only where a phrase stands in different contexts are single
   windows compared, once for each distinct context. Both give links from a
   stretch of a document to where it stood before.
3. Documents are dealt into shards. Each shard builds a run-compressed
   Burrows-Wheeler index of the passages that its documents may have from
   others, and streams the documents' linked stretches through it. The matching
   statistics decide what goes, so a hash collision removes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.run_index import STOP, RunIndex
from tidewater.llm.tables import stored
from tidewater.llm.words import INVERSE, MULTIPLIER, mixed, powers, text_groups
from tidewater.sources.tables import table_path

PHRASE = 20
#: Bytes of text whose contexts go to one part, on average.
PART_BYTES = 16 << 20
#: Bytes of text whose contexts are compared before they travel.
BATCH_BYTES = 4 << 20
#: Bytes of passages in one index, on average.
SHARD_BYTES = 1 << 20
#: Bytes of documents that are matched at once.
STREAM_BYTES = 1 << 22
#: Windows in a row: their phrase, a hash of all their bytes, the document, which
#: of its texts, the first window and how many.
CONTEXT_KINDS = ["<u8", "<u8", "<i8", "<i4", "<i4", "<i4"]
LINK = "doc long, version int, first int, n int, owner long, owner_version int, place int"
LINK_KINDS = ["<i8", "<i4", "<i4", "<i4", "<i8", "<i4", "<i4"]


class _Rolling:
    """Hashes of any stretches of ``data``."""

    def __init__(self, data: np.ndarray):
        self.totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(MULTIPLIER, len(data)), out=self.totals[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def every(self, size: int) -> np.ndarray:
        sums = self.totals[size:] - self.totals[:-size]
        return mixed(sums * self.back[:len(sums)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.totals[ends] - self.totals[starts]) * self.back[starts])


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    count, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width:size - width + count])


def _packed(columns: list[np.ndarray], kinds: list[str], part: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The parts that have rows, and the rows of each as one value, a column after the other."""
    order = np.argsort(part.astype(np.min_scalar_type(int(part.max(initial=0)))), kind="stable")
    part, columns = part[order], [c[order].astype(kind) for c, kind in zip(columns, kinds, strict=True)]
    edges = np.flatnonzero(np.append(np.append(True, part[1:] != part[:-1]), True)) if len(part) else np.zeros(1, int)
    return part[edges[:-1]].astype(np.int64), [b"".join(c[a:b].tobytes() for c in columns)
                                               for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _unpacked(values: pa.ChunkedArray, kinds: list[str]) -> list[np.ndarray]:
    width = sum(np.dtype(kind).itemsize for kind in kinds)
    parts: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in kinds]
    for value in values:
        data, at = value.as_buffer(), 0
        for column, kind in zip(parts, kinds, strict=True):
            column.append(np.frombuffer(data, kind, data.size // width, at))
            at += column[-1].nbytes
    return [np.concatenate(column) for column in parts]


def _traced(columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Links each context to the first document that has it.

    Returns the links, the other rows, which lie in the first document itself,
    and which of those stand beside another context of their phrase.
    """
    order = np.argsort(columns[0])
    edge = np.append(True, np.diff(columns[0][order]) != 0)
    single = edge & np.append(edge[1:], True)
    # A phrase that stands once needs no further look.
    alone = [c[order[single]] for c in columns]
    phrase, context, doc, version, first, n = columns = [c[order[~single]] for c in columns]
    order = np.lexsort((first, version, doc, context, phrase))
    phrase, context, doc, version, first, n = columns = [c[order] for c in columns]
    new_phrase = np.ones(len(order) + 1, bool)
    new_phrase[1:-1] = phrase[1:] != phrase[:-1]
    head = new_phrase[:-1].copy()
    head[1:] |= context[1:] != context[:-1]
    heads = np.flatnonzero(head)
    group = np.cumsum(head) - 1
    own = doc == doc[heads[group]]
    beside = ~new_phrase[heads] | ~new_phrase[np.append(heads[1:], len(order))]
    linked, owner = np.flatnonzero(~own), heads[group[~own]]
    links = _joined([doc[linked], version[linked], first[linked], n[linked], doc[owner], version[owner], first[owner]])
    return (links, [np.concatenate([a, c[own]]) for a, c in zip(alone, columns, strict=True)],
            np.append(np.zeros(len(alone[0]), bool), beside[group[own]]))


def _joined(links: list[np.ndarray]) -> list[np.ndarray]:
    """Links with those that go on from each other made one."""
    order = np.lexsort((links[2], links[6] - links[2], links[5], links[4], links[1], links[0]))
    doc, version, first, n, owner, owner_version, place = links = [c[order] for c in links]
    if not len(doc):
        return links
    new = np.ones(len(doc), bool)
    new[1:] = first[1:] > first[:-1] + n[:-1]
    for same in (doc, version, owner, owner_version, place - first):
        new[1:] |= same[1:] != same[:-1]
    heads = np.flatnonzero(new)
    last = np.append(heads[1:], len(doc)) - 1
    return [doc[heads], version[heads], first[heads], first[last] + n[last] - first[heads],
            owner[heads], owner_version[heads], place[heads]]


def _link_rows(links: list[np.ndarray], lone: list[np.ndarray]) -> pa.Table:
    """Rows of links; contexts that are to be compared by window have no owner, and their phrase as ``part``."""
    names = [c.split()[0] for c in LINK.split(", ")]
    phrase, _, doc, version, first, n = lone
    return pa.concat_tables([pa.table([pa.array(c) for c in links], names), pa.table({
        "doc": doc, "version": version, "first": first, "n": n, "part": phrase.view(np.int64)})],
        promote_options="default")


def _contexts(length: int, parts: int):
    """Packs the contexts of a batch by phrase; of equal ones in a batch, only the first document's travel."""
    phrase = min(PHRASE, length)

    def found(docs: np.ndarray, versions: np.ndarray, column: pa.Array) -> Iterator[list[np.ndarray]]:
        for texts in text_groups(column, 1 << 18):
            if len(texts.data) < length:
                continue
            rolling = _Rolling(texts.data)
            least = _sliding_min(rolling.every(phrase), length - phrase + 1)
            new = np.ones(len(least), bool)
            new[1:] = least[1:] != least[:-1]
            # Windows that reach into the next text aren't any.
            last = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
            for edge in (texts.offsets, last):
                new[edge[edge < len(least)]] = True
            first = np.flatnonzero(new)
            ends = np.append(first[1:], len(least))
            owner = np.searchsorted(texts.offsets, first, "right") - 1
            whole = first + length <= texts.offsets[owner + 1]
            first, ends, owner = first[whole], ends[whole], owner[whole]
            yield [least[first], rolling.of(first, ends + length - 1), docs[texts.first + owner],
                   versions[texts.first + owner], (first - texts.offsets[owner]).astype(np.int32),
                   (ends - first).astype(np.int32)]

    def packed(groups: list[list[np.ndarray]]) -> pa.RecordBatch:
        links, own, _ = _traced([np.concatenate(c) for c in zip(*groups, strict=True)])
        part, rows = _packed(own, CONTEXT_KINDS, own[0] % np.uint64(parts))
        # The links found so far travel along with the first part's rows.
        _, known = _packed(links, LINK_KINDS, np.zeros(len(links[0]), np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(rows, pa.binary()),
             pa.array([*known, *[None] * len(rows)][:len(rows)], pa.binary())], ["part", "contexts", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, size = [], 0
            for group in found(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
                groups.append(group)
                size += int(group[5].sum())
                if size > BATCH_BYTES:
                    yield packed(groups)
                    groups, size = [], 0
            if groups:
                yield packed(groups)
    return run


def _trace_part(rows: pa.Table) -> pa.Table:
    links, own, beside = _traced(_unpacked(rows["contexts"], CONTEXT_KINDS))
    known = _unpacked(rows["links"].drop_null(), LINK_KINDS)
    return _link_rows([np.concatenate(c) for c in zip(known, links, strict=True)], [c[beside] for c in own])


def _windows(length: int, parts: int):
    """Packs every window of the wanted contexts as a context of its own, by the context's phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            bounds = batch.column(3).offsets.to_numpy() - batch.column(3).offsets[0].as_py()
            phrases, firsts, counts = (x.to_numpy() for x in batch.column(3).flatten().flatten())
            for texts in text_groups(batch.column(2)):
                rows = np.arange(bounds[texts.first], bounds[texts.first + len(texts.offsets) - 1])
                n = counts[rows].astype(np.int64)
                at = np.repeat(firsts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
                owner = np.repeat(np.searchsorted(bounds, rows, "right") - 1, n)
                start = at + texts.offsets[owner - texts.first]
                part, packed = _packed(
                    [_Rolling(texts.data).of(start, start + length), np.zeros(len(at), np.uint64),
                     docs[owner], versions[owner], at, np.ones(len(at), np.int32)], CONTEXT_KINDS,
                    np.repeat(phrases[rows].view(np.uint64) % np.uint64(parts), n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(packed, pa.binary()), pa.nulls(len(part), pa.binary())],
                    ["part", "contexts", "links"])
    return run


def links_to_earlier(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of ``texts`` that may stand in an earlier document, and where."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(3 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    def traced(packed: DataFrame) -> DataFrame:
        return packed.groupBy("part").applyInArrow(_trace_part, f"{LINK}, part long")

    packed = "part long, contexts binary, links binary"
    found = stored(traced(texts.mapInArrow(_contexts(length, parts), packed)), "traced-contexts")
    lone = (found.where("owner is null").groupBy("doc", "version")
            .agg(F.collect_list(F.struct("part", "first", "n")).alias("wanted")))
    windows = (texts.join(lone, ["doc", "version"]).select("doc", "version", "text", "wanted")
               .mapInArrow(_windows(length, parts), packed))
    return found.union(traced(windows)).where("owner is not null").drop("part")


def _cut(length: int):
    """Joined stretches of each text for the shards that want them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            bounds = batch.column(3).offsets.to_numpy()
            shards, reads, firsts, counts = (x.to_numpy(zero_copy_only=False).astype(np.int64)
                                             for x in batch.column(3).flatten().flatten())
            texts = batch.column(2)
            for i, (doc, version) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                   strict=True)):
                part = slice(bounds[i] - bounds[0], bounds[i + 1] - bounds[0])
                group = 2 * shards[part] + reads[part]
                order = np.lexsort((firsts[part], group))
                group, first = group[order], firsts[part][order]
                end = first + counts[part][order]
                # Stretches follow each other within a group, so one running maximum serves all.
                shift = (group - group[0]) * (1 << 32)
                reach = np.maximum.accumulate(end + shift)
                new = np.append(True, first[1:] + shift[1:] > reach[:-1])
                starts = np.flatnonzero(new)
                lasts = (reach - shift)[np.append(starts[1:], len(first)) - 1]
                text = texts[i].as_buffer()
                out += [(int(g) >> 1, bool(g & 1), doc, version, int(a), text[int(a):int(b) + length - 1].to_pybytes())
                        for g, a, b in zip(group[starts], first[starts], lasts, strict=True)]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.bool_(), pa.int64(), pa.int32(),
                                                          pa.int32(), pa.binary()), strict=True)],
                ["shard", "reads", "doc", "version", "first", "piece"])
    return run


def _match(length: int):
    """Per shard: indexes the passages, which come first, then streams the documents' stretches."""
    def matched(index: RunIndex, rows: list[tuple]) -> pa.RecordBatch:
        docs, versions, firsts, pieces = zip(*rows, strict=True)
        data = np.frombuffer(b"".join(p + bytes([STOP]) for p in pieces), np.uint8)
        bounds = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        docs = np.array(docs, np.int64)
        none = np.iinfo(np.int64).max
        owner = np.repeat(np.arange(len(pieces)), np.diff(bounds))
        starts = np.flatnonzero(index.least_owners(data, bounds, none) < docs[owner])
        new = np.append(True, (starts[1:] > starts[:-1] + length) | (owner[starts[1:]] != owner[starts[:-1]]))
        heads = np.flatnonzero(new[:len(starts)])
        tails = np.append(heads[1:], len(starts))[:len(heads)] - 1
        piece = owner[starts[heads]]
        shift = np.array(firsts)[piece] - bounds[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[piece]), pa.array(np.array(versions, np.int32)[piece]),
             pa.array((starts[heads] + shift).astype(np.int32)),
             pa.array((starts[tails] + shift + length).astype(np.int32))], ["doc", "version", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, passages, index, waiting, size = None, [], None, [], 0
        for batch in batches:
            for key, reads, doc, version, first, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waiting and (key != shard or size > STREAM_BYTES):
                    yield matched(index, waiting)
                    waiting, size = [], 0
                if key != shard:
                    shard, passages, index = key, [], None
                if not reads:
                    passages.append((piece, doc))
                    continue
                if index is None:
                    index, passages = RunIndex(*map(list, zip(*passages, strict=True)), length), []
                waiting.append((doc, version, first, piece))
                size += len(piece)
        if waiting:
            yield matched(index, waiting)
    return run


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``doc, version, ranges``: bytes that ``length`` bytes in a row of an earlier document cover."""
    spark = texts.sparkSession
    links = stored(links_to_earlier(texts, length), "links-to-earlier")
    size = links.agg(F.sum("n")).first()[0] or 0
    shards = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    shard = F.pmod(F.xxhash64("doc", "version"), F.lit(shards)).alias("shard")
    reads = links.select("doc", "version", F.struct(shard, F.lit(True).alias("reads"), "first", "n").alias("cut"))
    holds = links.select(F.col("owner").alias("doc"), F.col("owner_version").alias("version"),
                         F.struct(shard, F.lit(False).alias("reads"), F.col("place").alias("first"), "n").alias("cut"))
    cuts = reads.union(holds).groupBy("doc", "version").agg(F.collect_set("cut").alias("cuts"))
    pieces = (texts.join(cuts, ["doc", "version"]).select("doc", "version", "text", "cuts")
              .mapInArrow(_cut(length), "shard long, reads boolean, doc long, version int, first int, piece binary"))
    found = (pieces.repartition("shard").sortWithinPartitions("shard", "reads")
             .mapInArrow(_match(length), "doc long, version int, first int, last int"))
    return (stored(found, "repeated-bytes").groupBy("doc", "version")
            .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text, at, parts, gone = (text or "").encode(), 0, [], 0
            joined: list[list[int]] = []
            for r in ranges or []:
                if joined and r["first"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], r["last"])
                else:
                    joined.append([r["first"], r["last"]])
            for first, last in joined:
                parts.append(text[at:first])
                gone, at = gone + last - first, last
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            spans.append(len(joined))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["others", "kept", "n_removed", "n_spans"])


def drop_long_matches(docs: DataFrame, text: str = "text", key: str = "doc_id", *,
                      length: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that remain, as binary), ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes. A byte goes if it lies in ``length`` (8 or more)
    bytes in a row that also stand in a document with a smaller ``key`` (an
    integer), all texts as they were before any removal. ``n_spans`` counts the
    removed stretches. Cuts may fall inside a character. Rows without a key are
    neither compared nor changed; a null text has no bytes. Rows that share a
    key don't count as earlier than each other. The new columns replace any of
    their names.
    """
    if length < 8:
        raise ValueError("length has to be 8 or more")
    long_key = F.col(key).cast("long")
    version = F.hash(text)
    texts = (docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= length))
             .select(long_key.alias("doc"), version.alias("version"), F.col(text).alias("text")))
    ranges = repeated_ranges(texts, length)
    kept = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    rows = docs.select(F.struct(*kept).alias("others"), F.col(text).alias("text"), long_key.alias("doc"),
                       version.alias("version"))
    result = T.StructType([T.StructField("others", rows.schema["others"].dataType), T.StructField("kept", T.BinaryType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return (rows.join(ranges, ["doc", "version"], "left").select("others", "text", "ranges")
            .mapInArrow(_remove, result)
            .select(*[F.col("others").getField(c).alias(c) for c in kept], "kept", "n_removed", "n_spans"))


def strip_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of those that remain."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_long_matches(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed",
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
