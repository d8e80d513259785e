"""Token id files in Re-Pair form, with access to any document on its own.

Documents are dealt into ranges of ascending keys and tokenised there. Every few
million ids form a block: its most frequent pairs of neighbouring ids are
replaced by new symbols, again and again, and the block keeps the rules, the
length each symbol expands to, and where each document's symbols begin. The
end id that closes a document is never part of a pair, so symbols don't reach
across documents and each one decodes alone.

Files are Parquet, one row per block, so any store that Spark writes to holds them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidewater.llm.words import WHITE_SPACE, Texts, Words, span_hashes, text_groups
from tidewater.session import run_dir
from tidewater.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END = 2
BLOCK_IDS = 3_000_000
#: Times a pair must occur in a block to get a rule.
LEAST_COUNT = 16
#: Distinct pieces of words a worker remembers.
REMEMBERED = 2_000_000
#: What the tokenizer's last token of a word ends with.
WORD_END = "</w>"
OTHER, SPACE, LETTER, SYMBOL, APOSTROPHE = range(5)
#: Kind of each byte; those of other than ASCII characters are OTHER.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[:128] = [SPACE if WHITE_SPACE[i] else LETTER if chr(i).isalpha() else APOSTROPHE if chr(i) == "'" else SYMBOL
               for i in range(128)]
BLOCK = ("shard int, start long, n_ids long, keys array<long>, bounds binary, symbols binary, "
         "rules binary, lengths binary, first_symbol int")


def find_pieces(texts: Texts) -> Words:
    """The words of each text, also parted where an ASCII letter meets another ASCII character.

    The tokenizer parts words there itself, but for an apostrophe before a letter.
    """
    kind = KINDS[texts.data]
    before, after = kind[:-1], kind[1:]
    parted = ((before == LETTER) & ((after == SYMBOL) | (after == APOSTROPHE))
              | (before == SYMBOL) & (after == LETTER))
    inside = np.zeros(len(kind) + 2, bool)
    inside[1:-1] = kind != SPACE
    edge = np.zeros(len(kind) + 1, bool)
    edge[1:-1] = parted
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _word_ends(piece: str) -> int:
    """How many words the tokenizer makes of a piece; 0 if that takes a closer look.

    A run of letters is one word, every digit is one. Beyond Latin letters up to
    U+012F, scripts and cases have rules of their own.
    """
    if piece.isalpha():
        return int(piece.isascii() or max(piece) < "\u0130")
    return len(piece) if piece.isascii() and piece.isdigit() else 0


class Encoder:
    """Token ids of pieces of words, each encoded once."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.closes = np.zeros(self.vocabulary, bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        # For letters and digits, lower case and the word ends are all that the first steps add.
        self.simple = Tokenizer.from_str(model)
        self.simple.normalizer = None
        self.simple.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    @staticmethod
    def _tokens(tokenizer: Tokenizer, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings, and how many each has."""
        found = [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _learn(self, hashes: np.ndarray, strings: list[str]) -> None:
        """Encodes new pieces, many at once where it is known how many word ends each one has."""
        ends = np.fromiter(map(_word_ends, strings), np.int64, len(strings))
        known = [strings[i] if ends[i] == 1 else " ".join(strings[i]) for i in np.flatnonzero(ends).tolist()]
        ids, _ = self._tokens(self.simple, [" ".join(known[i:i + 256]).lower()
                                            for i in range(0, len(known), 256)])
        last = np.flatnonzero(self.closes[ids])[np.cumsum(ends[ends > 0]) - 1]
        others, sizes = self._tokens(self.tokenizer, [strings[i] for i in np.flatnonzero(ends == 0).tolist()])
        size = np.zeros(len(strings), np.int64)
        size[ends > 0] = np.diff(last, prepend=-1)
        size[ends == 0] = sizes
        at = np.zeros(len(strings), np.int64)
        at[ends > 0] = last + 1 - size[ends > 0]
        at[ends == 0] = len(ids) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, len(self.flat) + at)
        self.size = np.insert(self.size, place, size)
        self.flat = np.concatenate([self.flat, ids, others])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, an end id behind each, and where each text begins."""
        pieces = find_pieces(texts)
        distinct = pa.array(span_hashes(texts.data, pieces.starts, pieces.ends)).dictionary_encode()
        which, hashes = distinct.indices.to_numpy(), distinct.dictionary.to_numpy()
        # Hashes are numbered as they first occur; they are looked up in ascending order.
        where = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
        order = np.argsort(hashes)
        hashes, where = hashes[order], where[order]
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        fresh = (np.append(self.known, 0)[place] != hashes) | (place == len(self.known))
        if fresh.any():
            data = texts.data.tobytes()
            self._learn(hashes[fresh], [data[a:b].decode() for a, b in zip(
                pieces.starts[where[fresh]].tolist(), pieces.ends[where[fresh]].tolist(), strict=True)])
        slots = np.empty(len(hashes), np.int64)
        slots[order] = np.searchsorted(self.known, hashes)
        size, at = self.size[slots][which], self.at[slots][which]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.flat[np.arange(total[-1]) + np.repeat(at - total[:-1], size)]
        bounds = total[pieces.bounds]
        return np.insert(ids, bounds[1:], END), bounds + np.arange(len(bounds))


class Grammar(NamedTuple):
    """``symbols`` from ``first_symbol`` on stand for the pair in ``rules``; ``lengths``
    are the ids each of those expands to."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first_symbol: int


class _Pairs(NamedTuple):
    """Neighbours that may still get a rule: ``size`` places from ``start`` on hold the pair
    ``code``, or did once; at most ``count`` of them still do."""

    code: np.ndarray
    count: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _choose(pairs: _Pairs, level: int) -> np.ndarray:
    """Pairs of ``level`` places and more that can be replaced together, frequent ones first.

    No symbol ends one of them and begins another, so their places don't overlap.
    """
    rows = np.flatnonzero(pairs.count >= level)
    rows = rows[np.lexsort((pairs.code[rows], -pairs.count[rows]))]
    begins, ends, chosen = set(), set(), []
    codes = pairs.code[rows]
    for row, a, b in zip(rows.tolist(), (codes >> 32).tolist(), (codes & 0xFFFFFFFF).tolist(), strict=True):
        if a not in ends and b not in begins:
            begins.add(a)
            ends.add(b)
            chosen.append(row)
    return np.array(chosen)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of each range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def compress(ids: np.ndarray, bounds: np.ndarray, first_symbol: int) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids`` and the bounds of the same stretches among its symbols.

    Goes on until no pair has ``LEAST_COUNT`` places. All pairs are counted once;
    afterwards only those beside a new symbol are, so the work grows with the
    number of replacements. As one half of a pair is always the newest symbol
    in it, a pair never gains places later.
    """
    # Symbols with an end id on both sides; each knows its neighbours, replaced ones are -1.
    symbols = np.concatenate([[END], ids, [END]], dtype=np.int32)
    following = np.arange(1, len(symbols) + 1)
    previous = np.arange(-1, len(symbols) - 1)
    places = np.empty(3 * len(symbols), np.int64)
    used = 0
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(first_symbol, np.int64)

    def count(at: np.ndarray, a: np.ndarray, b: np.ndarray) -> _Pairs:
        nonlocal used
        inner = (a != END) & (b != END)
        at, a, b = at[inner], a[inner].astype(np.int64), b[inner]
        half, whole = len(lengths).bit_length(), len(symbols).bit_length()
        if 2 * half + whole < 64:
            # Pair and place fit into one number, which sorts several times faster.
            packed = np.sort((a << half | b) << whole | at)
            at = packed & (1 << whole) - 1
            packed >>= whole
            codes = packed >> half << 32 | packed & (1 << half) - 1
        else:
            codes = a << 32 | b
            order = np.lexsort((at, codes))
            at, codes = at[order], codes[order]
        start = np.flatnonzero(np.diff(codes, prepend=-1))
        size = np.diff(start, append=len(codes))
        start, size = start[size >= LEAST_COUNT], size[size >= LEAST_COUNT]
        kept = at[ranges(start, size)]
        places[used:used + len(kept)] = kept
        used += len(kept)
        return _Pairs(codes[start], size, used - len(kept) + np.cumsum(size) - size, size)

    pairs = count(np.arange(len(symbols) - 1), symbols[:-1], symbols[1:])
    while len(pairs.code):
        level = max(LEAST_COUNT, int(pairs.count.max()) // 2)
        chosen = _choose(pairs, level)
        both = np.stack([pairs.code[chosen] >> 32, pairs.code[chosen] & 0xFFFFFFFF], axis=1)
        first, second = both.astype(np.int32).T.copy()
        sizes = pairs.size[chosen]
        at = places[ranges(pairs.start[chosen], sizes)]
        still = symbols[at] == np.repeat(first, sizes)
        at, rule = at[still], np.repeat(np.arange(len(chosen)), sizes)[still]
        still = symbols[following[at]] == second[rule]
        at, rule = at[still], rule[still]
        if (first == second).any():
            same = np.flatnonzero((first == second)[rule])
            # In a run of one symbol every other place counts.
            run = np.append(True, following[at[same[:-1]]] != at[same[1:]])[:len(same)]
            number = np.arange(len(same))
            odd = (number - np.maximum.accumulate(np.where(run, number, 0))) % 2 == 1
            at, rule = np.delete(at, same[odd]), np.delete(rule, same[odd])
        pairs.count[chosen] = np.bincount(rule, minlength=len(chosen))
        # Counts were upper bounds; what fell far below the level waits for its turn.
        taken = pairs.count[chosen] >= max(LEAST_COUNT, level // 2)
        at, rule = at[taken[rule]], (np.cumsum(taken) - 1)[rule[taken[rule]]]
        pairs.count[chosen[taken]] = 0

        gone = following[at]
        next_symbol = len(lengths)
        symbols[at], symbols[gone] = next_symbol + rule, -1
        after = following[gone]
        following[at], previous[after] = after, at
        rules.append(both[taken])
        lengths = np.append(lengths, lengths[both[taken]].sum(axis=1))
        before = previous[at]
        beside = np.concatenate([before[symbols[before] < next_symbol], at])
        new = count(beside, symbols[beside], symbols[following[beside]])
        left = pairs.count >= LEAST_COUNT
        pairs = _Pairs(*(np.concatenate([old[left], more]) for old, more in zip(pairs, new, strict=True)))
    alive = symbols[1:-1] >= 0
    return (Grammar(symbols[1:-1][alive].astype(np.int64), np.concatenate(rules), lengths[first_symbol:], first_symbol),
            np.concatenate([[0], np.cumsum(alive)])[bounds])


def expand(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids that symbols ``start`` to ``end`` stand for."""
    symbols, first = grammar.symbols[start:end], grammar.first_symbol
    replaced = symbols >= first
    rule = symbols[replaced] - first
    used = np.zeros(len(grammar.rules), bool)
    used[rule] = True
    # Each rule in use is expanded once.
    ids = np.flatnonzero(used) + first
    while len(high := np.flatnonzero(ids >= first)):
        pairs = grammar.rules[ids[high] - first]
        ids = np.insert(ids, high + 1, pairs[:, 1])
        ids[high + np.arange(len(high))] = pairs[:, 0]
    size = np.where(used, grammar.lengths, 0)
    sizes = np.ones(len(symbols), np.int64)
    sizes[replaced] = size[rule]
    found = np.repeat(symbols, sizes)
    found[np.repeat(replaced, sizes)] = ids[ranges((np.cumsum(size) - size)[rule], size[rule])]
    return found


@lru_cache(1)
def _encoder(model: str) -> Encoder:
    return Encoder(model)


def _blocks(model: str):
    """Blocks of the partition's documents, in the order they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = _encoder(model), TaskContext.get().partitionId(), 0
        keys, ids, bounds, size = [], [], [np.zeros(1, np.int64)], 0

        def block() -> pa.RecordBatch:
            grammar, at = compress(np.concatenate(ids), np.concatenate(bounds), encoder.vocabulary)
            values = {"shard": shard, "start": written, "n_ids": size,
                      "keys": pa.concat_arrays(keys).to_pylist(), "bounds": at.astype("<u4").tobytes(),
                      "symbols": grammar.symbols.astype("<u4").tobytes(),
                      "rules": grammar.rules.astype("<u4").tobytes(),
                      "lengths": grammar.lengths.astype("<u4").tobytes(),
                      "first_symbol": grammar.first_symbol}
            kinds = {"shard": pa.int32(), "start": pa.int64(), "n_ids": pa.int64(),
                     "keys": pa.list_(pa.int64()), "first_symbol": pa.int32()}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kinds.get(k, pa.binary())) for k, v in values.items()], list(values))

        for batch in batches:
            for texts in text_groups(batch.column(1), 4 << 20):
                found, starts = encoder.encode(texts)
                keys.append(batch.column(0).slice(texts.first, len(starts) - 1))
                ids.append(found)
                bounds.append(size + starts[1:])
                size += len(found)
                if size >= BLOCK_IDS:
                    yield block()
                    written += size
                    keys, ids, bounds, size = [], [], [np.zeros(1, np.int64)], 0
        if keys:
            yield block()
    return run


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id",
                      model: str | None = None) -> None:
    """Writes the token ids of every document to ``path``, in ascending order of ``key``.

    ``key`` is an integer; nulls come first. Null texts count as empty: their
    ids are the end id alone. Rows with the same key lie next to each other.
    """
    (docs.select(F.col(key).cast("long").alias("key"), text)
     .repartitionByRange(F.col("key").asc_nulls_first())
     .sortWithinPartitions(F.col("key").asc_nulls_first())
     .mapInArrow(_blocks(model or read_tokenizer()), BLOCK)
     .write.option("compression", "zstd").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document of each block: key, ids before it, packed ids."""
    for batch in batches:
        for row in range(len(batch)):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            part = {name: np.frombuffer(value[name].as_buffer(), "<u4").astype(np.int64)
                    for name in ("bounds", "symbols", "rules", "lengths")}
            first = value["first_symbol"].as_py()
            grammar = Grammar(part["symbols"], part["rules"].reshape(-1, 2), part["lengths"], first)
            sizes = np.ones(len(grammar.symbols), np.int64)
            high = grammar.symbols >= first
            sizes[high] = grammar.lengths[grammar.symbols[high] - first]
            at = np.concatenate([[0], np.cumsum(sizes)])[part["bounds"]]
            data = expand(grammar).astype("<u4")
            yield pa.RecordBatch.from_arrays([
                value["keys"].values, pa.array(at[:-1] + value["start"].as_py()),
                pa.array([data[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                ["key", "start", "tokens"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``tokens`` (packed
    little-endian 32-bit ids, with the end id) of every document in the files."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition that was written, so these rows can go to every task.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return (blocks.join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("start") + F.col("_before")).drop("_before")
            .mapInArrow(_documents, "key long, start long, tokens binary"))


def tokenise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from their files."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
