"""Word positions and hashes of whole Arrow text columns, without a Python
object per word.

Words are runs of bytes other than the six ASCII white-space characters, so
UTF-8 needs no decoding. Hashes are 64-bit polynomials of the bytes, taken
from running sums: every word costs the same few vector operations, whatever
its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte values with A-Z turned into a-z.
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
PIECE = 1 << 20


class Texts(NamedTuple):
    """Some consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_groups(column: pa.Array, limit: int = 1 << 20) -> Iterator[Texts]:
    """Groups of whole texts of about ``limit`` bytes; a longer text is a group of its own.

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of each text; no word spans two texts."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~separators[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64."""
    return _powers(base, max(PIECE, 1 << (size - 1).bit_length() if size else 1))[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-free polynomial hash of ``values[start:end]`` for each range."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(MULTIPLIER, len(values)), out=totals[1:])
    return (totals[ends] - totals[starts]) * powers(INVERSE, len(values) + 1)[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges ascend and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
        piece = data[starts[i]:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        hashes[i:j] = range_sums(piece, starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return mixed(hashes)


def windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words that start at each word, and whether they lie in one text."""
    count = max(0, len(hashes) - length + 1)
    first = np.arange(count)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    return mixed(range_sums(hashes, first, first + length)), first + length <= ends


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums per-word values over each text."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[words.bounds[1:]] - totals[words.bounds[:-1]]
