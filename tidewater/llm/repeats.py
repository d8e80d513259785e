"""Removal of long word sequences that an earlier document already has.

Three steps, none of which compares documents pairwise:

1. Every window of consecutive words is hashed. The smallest hash of a short
   phrase inside a window names its bucket, so equal windows always share one,
   and one row carries the roughly twenty windows in a row that do. Read in
   order of document id, a bucket shows at once which windows an earlier
   document has. Adjoining ones make up recurring passages.
2. The passages are cut from the documents that have them first. Documents are
   dealt into shards; each shard gets the passages it needs, once each.
3. Each shard compiles its passages into an Aho-Corasick automaton and streams
   its documents through it. The automaton compares the text itself, so a hash
   collision removes nothing, and it finds every occurrence of each passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.mixing import word_count
from tidewater.llm.tables import stored
from tidewater.llm.words import find_words, span_hashes, text_groups, windows
from tidewater.sources.tables import table_path

#: Words of the phrases whose smallest hash names a window's bucket.
PHRASE = 10
#: Words of passages in one automaton, on average; about 150 MB of memory.
SHARD_WORDS = 400_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
GAP = r"[\x20\x09-\x0D]+"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` values in a row."""
    count, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width:size - width + count])


def _window_rows(length: int):
    """Rows of ``bucket``, ``doc``, ``first`` (word) and ``hashes`` of the windows from there on."""
    phrase = min(PHRASE, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_groups(batch.column(1)):
                words = find_words(texts)
                hashes = span_hashes(texts.data, words.starts, words.ends)
                found, whole = windows(words, hashes, length)
                if not whole.any():
                    continue
                phrases, _ = windows(words, hashes, phrase)
                buckets = _sliding_min(phrases, length - phrase + 1)
                owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
                owner = owner[:len(found)]
                at = np.flatnonzero(whole)
                new = np.ones(len(at), bool)
                new[1:] = ((buckets[at][1:] != buckets[at][:-1]) | (np.diff(at) != 1)
                           | (owner[at][1:] != owner[at][:-1]))
                starts = np.flatnonzero(new)
                first = at[starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets[first].view(np.int64)),
                    pa.array(ids[texts.first + owner[first]]),
                    pa.array(first - words.bounds[owner[first]]),
                    pa.ListArray.from_arrays(np.append(starts, len(at)).astype(np.int32),
                                             pa.array(found[at].view(np.int64)))],
                    ["bucket", "doc", "first", "hashes"])
    return run


def _earlier_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that an earlier document has: ``doc``, its ``first`` window,
    ``owner``, the owner's first window, and how many.

    Rows come by bucket and document. Of the current bucket, each distinct
    window and its first owner are remembered, however many documents have it.
    """
    bucket, seen = None, {}
    for batch in batches:
        buckets, docs, firsts = (batch.column(i).to_numpy() for i in range(3))
        bounds = batch.column(3).offsets.to_numpy()
        values = batch.column(3).values.to_numpy()
        again = np.zeros(len(buckets) + 1, bool)
        again[1:-1] = buckets[1:] == buckets[:-1]
        # Rows alone in their bucket need no look; the last may go on in the next batch.
        look = again[:-1] | again[1:]
        look[:1] = look[-1:] = True
        runs = []
        for i in np.flatnonzero(look).tolist():
            if buckets[i] != bucket:
                bucket, seen = buckets[i], {}
            doc, first = int(docs[i]), int(firsts[i])
            run = None
            for at, value in enumerate(values[bounds[i]:bounds[i + 1]].tolist(), first):
                owner, place = seen.setdefault(value, (doc, at))
                if owner == doc:
                    run = None
                elif run and run[2] == owner and run[3] + run[4] == place:
                    run[4] += 1
                else:
                    run = [doc, at, owner, place, 1]
                    runs.append(run)
        columns = np.array(runs, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                         ["doc", "first", "owner", "place", "n"])


def recurring_passages(docs: DataFrame, text: str, key: str, length: int) -> DataFrame:
    """``doc``, ``owner``, ``first``, ``last``: words of the owner that ``doc`` repeats."""
    picked = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    runs = (picked.mapInArrow(_window_rows(length), "bucket long, doc long, first long, hashes array<long>")
            .repartition("bucket").sortWithinPartitions("bucket", "doc")
            .mapInArrow(_earlier_windows, "doc long, first long, owner long, place long, n long"))
    shift = F.col("first") - F.col("place")
    order = Window.partitionBy("doc", "owner", "shift").orderBy("place")
    joined = F.coalesce(F.lag(F.col("place") + F.col("n")).over(order) >= F.col("place"), F.lit(False))
    return (stored(runs, "repeated-windows").withColumn("shift", shift)
            .withColumn("_new", F.when(joined, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(order))
            .groupBy("doc", "owner", "shift", "_run")
            .agg(F.min("place").alias("first"),
                 (F.max(F.col("place") + F.col("n")) + length - 1).alias("last"))
            .select("doc", "owner", "first", "last"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages' words, each followed by a space, for the shards that need them."""
    for batch in batches:
        rows: dict[str, list] = {"shard": [], "owner": [], "passage": []}
        for owner, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = WORD.findall(text or "")
            for part in wanted:
                rows["shard"].append(part["shard"])
                rows["owner"].append(owner)
                rows["passage"].append(" ".join(["", *words[part["first"]:part["last"]], ""]))
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("shard", pa.int64()), ("owner", pa.int64()),
                                                          ("passage", pa.string())]))


def _covered(automaton, text: str, doc: int) -> np.ndarray | None:
    """Which words of ``text`` lie in a passage of an earlier document; None if none does."""
    plain = " ".join(["", *WORD.findall(text), ""])
    hits = [(end - size + 1, end) for end, (size, owner) in automaton.iter(plain) if owner < doc]
    if not hits:
        return None
    spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
    change = np.zeros(len(spaces), np.int64)
    starts, ends = np.searchsorted(spaces, np.array(hits).T)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:-1] > 0


def _without(text: str, covered: np.ndarray) -> str:
    """The other words, with the white space between neighbours."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]]).astype(np.int8)))
    return " ".join(text[spans[a][0]:spans[b - 1][1]] for a, b in edges.reshape(-1, 2).tolist())


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: compiles the passages, which come first, then strips the documents."""
    shard, automaton = None, None
    for batch in batches:
        shards, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        passages, texts = batch.column(2), batch.column(3).to_pylist()
        is_text = passages.is_null().to_numpy(zero_copy_only=False)
        removed = np.zeros(len(shards), np.int64)
        for i, passage in enumerate(passages.to_pylist()):
            if shards[i] != shard:
                shard, automaton = shards[i], ahocorasick.Automaton()
            if passage is not None:
                _, owner = automaton.get(passage, (0, keys[i]))
                automaton.add_word(passage, (len(passage), min(owner, keys[i])))
            elif len(automaton) and texts[i] and keys[i] is not None:
                if automaton.kind != ahocorasick.AHOCORASICK:
                    automaton.make_automaton()
                covered = _covered(automaton, texts[i], keys[i])
                if covered is not None:
                    removed[i] = covered.sum()
                    texts[i] = _without(texts[i], covered)
        yield pa.RecordBatch.from_arrays(
            [batch.column(4), pa.array(texts, pa.string()), pa.array(removed)],
            ["others", "text", "n_removed"]).filter(pa.array(is_text))


def drop_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", *,
                 length: int = 50, removed: str = "n_removed") -> DataFrame:
    """``docs`` without the words that an earlier document already has, plus how many those were.

    The number goes into a column named ``removed``, in place of any of that name.

    A word goes if it lies in ``length`` consecutive words that also stand in a
    document with a smaller ``key`` (an integer). All texts are compared as they
    were before any removal. Texts that lose nothing stay as they are; of the
    others the remaining stretches are joined by one space. Rows without a key
    are neither compared nor changed; null texts stay null. Rows that share a
    key don't count as earlier than each other.
    """
    spark = docs.sparkSession
    links = stored(recurring_passages(docs, text, key, length), "passages")
    size = links.agg(F.sum(F.col("last") - F.col("first"))).first()[0] or 0
    shards = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_WORDS)

    wanted = (links.select(F.pmod(F.xxhash64("doc"), F.lit(shards)).alias("shard"),
                           "owner", "first", "last").distinct()
              .groupBy("owner").agg(F.collect_list(F.struct("shard", "first", "last")).alias("wanted")))
    none = F.lit(None)
    others = [c for c in docs.columns if c != text]
    kept = F.struct(*others)
    rows = docs.select(F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(shards)).alias("shard"),
                       F.col(key).cast("long").alias("owner"), none.cast("string").alias("passage"),
                       F.col(text).alias("text"), kept.alias("others"))
    fields = rows.schema["others"].dataType
    passages = (docs.select(F.col(key).cast("long").alias("owner"), text).join(wanted, "owner")
                .mapInArrow(_cut, "shard long, owner long, passage string")
                .select("*", none.cast("string").alias("text"), none.cast(fields).alias("others")))
    result = T.StructType([T.StructField("others", fields), T.StructField("text", T.StringType()),
                           T.StructField("n_removed", T.LongType())])
    return (passages.union(rows).repartition("shard")
            .sortWithinPartitions("shard", F.col("passage").isNull())
            .mapInArrow(_stream, result)
            .select(*(F.col("text").alias(c) if c == text else F.col("others").getField(c).alias(c)
                      for c in docs.columns if c != removed), F.col("n_removed").alias(removed)))


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of the words it keeps."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return drop_repeats(docs).select(
        "doc_id", (word_count("text") + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(kept, 256).alias("kept_sha256"))
