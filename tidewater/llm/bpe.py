"""Byte-level BPE encoding and decoding with DuckDB inside each task.

A text is cut into stretches of white space and the word behind them; the split
pattern never joins two of those, so each distinct stretch is encoded once per
worker. Its pieces become token-position rows of a recursive query: rows join
the merge table with their right neighbour, every piece contracts its
leftmost pair of lowest rank, and the query repeats until no pair is left.
Decoding joins token ids with the vocabulary and aggregates the bytes in order.

The vocabulary is read on the driver and travels with the tasks; its size is
that of its file. Tokens are kept packed, as little-endian 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import Texts, find_words, span_hashes, text_groups
from tidewater.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The vocabulary's split pattern.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Distinct stretches a worker remembers, about 40 bytes each.
REMEMBERED = 2_000_000
DECODE_TOKENS = 1_000_000
#: Bytes from which a single piece contracts all its lowest pairs at once; the
#: rows of the recursive query grow with the square of a piece's length.
LONG_PIECE = 200

#: place: position of a token's first byte in its piece; next: id of the token behind it.
#: best: the lowest rank a piece can contract, then the leftmost place for it, in one number.
CONTRACT = """
WITH RECURSIVE tokens(step, piece, place, id, next) AS (
    SELECT 0, piece, place, id, lead(id) OVER (PARTITION BY piece ORDER BY place) FROM letters
    UNION ALL (
    WITH lowest AS (
        SELECT piece, min(merged * 4294967296 + place) AS best
        FROM tokens JOIN merges ON a = id AND b = next GROUP BY piece),
    contracted AS (
        SELECT step + 1 AS step, piece, place, best % 4294967296 AS merged_at,
               CASE WHEN place = merged_at THEN best // 4294967296 ELSE id END AS id,
               lag(place) OVER (PARTITION BY piece ORDER BY place) AS before
        FROM tokens JOIN lowest USING (piece))
    SELECT step, piece, place, id, lead(id) OVER (PARTITION BY piece ORDER BY place)
    FROM contracted WHERE before IS DISTINCT FROM merged_at)
)
SELECT piece, id
FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
ORDER BY piece, place
"""
JOIN_BYTES = """
SELECT string_agg(vocabulary.hex, '' ORDER BY place) AS hex
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class Codec:
    """Encoder and decoder for one vocabulary, with what it has encoded so far."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.letters = np.array([self.ids[bytes([b])] for b in range(256)])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        splits = [(self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items()
                  for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        a, b, merged = (pa.array(c, pa.int64()) for c in zip(*splits, strict=True))
        self._load("merges", pa.table({"a": a, "b": b, "merged": merged}))
        codes = np.array([x << 32 | y for x, y, _ in splits])
        order = np.argsort(codes)
        self.pairs, self.merged = codes[order], np.array([z for *_, z in splits])[order]
        #: Tokens whose making can give a pair of a lower rank than their own.
        self.early = {x for pair in splits for x in pair[:2] if pair[2] < x}
        self._load("vocabulary", pa.table({"id": pa.array(self.ids.values(), pa.int64()),
                                           "hex": [t.hex() for t in self.ids]}))
        self._forget()

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("loaded", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def contract(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        if not pieces:
            return []
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        starts = np.cumsum(sizes) - sizes
        self._load("letters", pa.table({
            "piece": np.repeat(np.arange(len(pieces)), sizes),
            "place": np.arange(len(data)) - np.repeat(starts, sizes), "id": self.letters[data]}))
        found = self.db.execute(CONTRACT).fetchnumpy()
        return np.split(found["id"].astype(np.uint32),
                        np.searchsorted(found["piece"], np.arange(1, len(pieces))))

    def contract_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one piece, a rank at a time.

        Pairs of one rank can go together unless the new token could make a
        pair that comes first; then they go one by one, from the left.
        """
        ids = self.letters[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            codes = ids[:-1] << 32 | ids[1:]
            slots = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            ranks = np.where(self.pairs[slots] == codes, self.merged[slots], len(self.ids) + 1)
            best = int(ranks.min())
            if best > len(self.ids):
                break
            at = np.flatnonzero(ranks == best)
            if best in self.early:
                at = at[:1]
            count = np.arange(len(at))
            runs = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, count, 0))
            at = at[(count - runs) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype(np.uint32)

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the distinct pieces of all are contracted together."""
        cut = [[piece.encode() for piece in PATTERN.findall(text)] for text in texts]
        distinct = {piece for pieces in cut for piece in pieces}
        tokens = {p: np.array([self.ids[p]], np.uint32) for p in distinct if p in self.ids}
        tokens |= {p: self.contract_long(p) for p in distinct
                   if len(p) >= LONG_PIECE and p not in tokens}
        rest = [p for p in distinct if p not in tokens]
        tokens |= zip(rest, self.contract(rest), strict=True)
        none = [np.zeros(0, np.uint32)]
        return [np.concatenate([tokens[p] for p in pieces] or none) for pieces in cut]

    def encode(self, texts: Texts) -> list[bytes]:
        """Packed token ids of each text."""
        words = find_words(texts)
        # Each stretch ends with its word; white space behind the last word is one more.
        ends = np.union1d(words.ends, texts.offsets[1:])
        ends = ends[ends > 0]
        starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
        hashes = span_hashes(texts.data, starts, ends)
        new, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, new)
        fresh = np.append(self.known, 0)[place] != new
        fresh |= place == len(self.known)
        data = texts.data.tobytes()
        strings = [data[a:b].decode() for a, b in zip(starts[where[fresh]].tolist(),
                                                      ends[where[fresh]].tolist(), strict=True)]
        found = self.encode_each(strings)
        # Other white space at the end of a stretch could join with what follows.
        sizes = np.array([-1 if s[-1].isspace() and s[-1] not in " \t\n\v\f\r" else len(ids)
                          for s, ids in zip(strings, found, strict=True)], np.int64)
        lengths = np.array([len(ids) for ids in found], np.int64)
        place = place[fresh]
        self.known = np.insert(self.known, place, new[fresh])
        self.at = np.insert(self.at, place, len(self.flat) + np.cumsum(lengths) - lengths)
        self.size = np.insert(self.size, place, sizes)
        self.flat = np.concatenate([self.flat, *found])

        slots = np.searchsorted(self.known, new)[which]
        size, at = self.size[slots], self.at[slots]
        bounds = np.searchsorted(ends, texts.offsets, "right")
        odd = np.concatenate([[0], np.cumsum(size < 0)])
        size = np.maximum(size, 0)
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.flat[np.arange(total[-1]) + np.repeat(at - total[:-1], size)]
        packed = [ids[a:b].tobytes() for a, b in zip(total[bounds[:-1]], total[bounds[1:]], strict=True)]
        whole = np.flatnonzero(odd[bounds[1:]] > odd[bounds[:-1]]).tolist()
        again = self.encode_each([data[texts.offsets[i]:texts.offsets[i + 1]].decode() for i in whole])
        for i, ids in zip(whole, again, strict=True):
            packed[i] = ids.tobytes()
        return packed

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes of each text, from its packed token ids."""
        out, first = [b""] * len(packed), 0
        while first < len(packed):
            last, size = first, 0
            while last < len(packed) and (last == first or size + len(packed[last]) <= 4 * DECODE_TOKENS):
                size += len(packed[last])
                last += 1
            part = packed[first:last]
            sizes = np.array([len(p) // 4 for p in part])
            self.db.register("ids", pa.table({
                "text": np.repeat(np.arange(first, last), sizes), "place": np.arange(size // 4),
                "id": np.frombuffer(b"".join(part), "<u4").astype(np.int64)}))
            full = (np.flatnonzero(sizes) + first).tolist()
            for i, (text,) in zip(full, self.db.execute(JOIN_BYTES).fetchall(), strict=True):
                out[i] = bytes.fromhex(text)
            self.db.unregister("ids")
            first = last
        return out


@lru_cache(1)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _code(ranks: bytes, decode: bool):
    """Adds packed tokens of the last column, the text, and the bytes they stand for if asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for texts in text_groups(batch.column(batch.num_columns - 1), 2 << 20):
                tokens = codec.encode(texts)
                part = batch.slice(texts.first, len(tokens))
                decoded = [pa.array(codec.decode(tokens), pa.binary())] if decode else []
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tokens, pa.binary()), *decoded],
                    [*batch.schema.names, "tokens", "decoded"][:batch.num_columns + 1 + decode])
    return run


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, text: str = "text", ranks: bytes | None = None, *,
                 decode: bool = True) -> DataFrame:
    """``docs`` with ``tokens`` (packed token ids) and, with ``decode``, ``decoded`` (the bytes they stand for).

    A null text is encoded as an empty one. Earlier columns of these two names
    are replaced.
    """
    added = ["tokens", "decoded"][:1 + decode]
    others = [c for c in docs.columns if c != text and c not in added]
    picked = docs.select(*others, text)
    schema = T.StructType([*picked.schema.fields, *(T.StructField(c, T.BinaryType()) for c in added)])
    return picked.mapInArrow(_code(ranks or read_ranks(), decode), schema)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded bytes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_texts(docs).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
