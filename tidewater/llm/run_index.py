"""A run-compressed Burrows-Wheeler index in numpy, and matching statistics on it.

The transform of repetitive text has few runs of equal bytes. The index keeps
per run its byte, its start, where its first row leads one byte to the left, and
the text positions of its first and last row. Patterns are read from the end.
Each step knows a row that shares as much with the rest of the pattern as any,
counted up to the length that matters. If that row's run has the next byte,
it leads on; else the nearest run with that byte above or below does, whichever
shares more. Thousands of patterns take each step together.
"""

from __future__ import annotations

import numpy as np

#: Bytes that UTF-8 text never has: between indexed texts, at their very end, and after a pattern.
GAP, END, STOP = 255, 254, 253
#: Bytes of a pattern that one lane reads, besides the overlap.
LANE = 256
#: The run of every so many rows is kept; others are a few runs on.
SAMPLE = 8


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the first as the lowest; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = padded[:len(data)].copy()
    for i in range(1, 8):
        words |= padded[i:len(data) + i] << np.uint64(8 * i)
    return words


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a text in order, by its ``words_at``.

    The text's last byte has to be unique and above zero.
    """
    n = len(words)
    first = words.byteswap()
    order = np.argsort(first)
    new = np.ones(n, bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 8
    while True:
        # Places in the order that share their rank with a neighbour.
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        rows = order[places]
        keys = rank[rows] * n + rank[(rows + width) % n]
        by = np.argsort(keys)
        rows, keys = rows[by], keys[by]
        order[places] = rows
        apart = np.ones(len(rows), bool)
        apart[1:] = keys[1:] != keys[:-1]
        new[places] = apart
        rank[rows] = places[np.maximum.accumulate(np.where(apart, np.arange(len(rows)), 0))]
        width *= 2


class RunIndex:
    """Index of some texts, each with an owner; finds strings of ``length`` bytes and their least owner."""

    def __init__(self, texts: list[bytes], owners: list[int], length: int):
        self.length = length
        joined = bytes([GAP]).join(texts) + bytes([END])
        text = np.frombuffer(joined, np.uint8)
        self.words = words_at(text)
        order = suffix_order(self.words)
        last = text[order - 1]
        head = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        self.starts = np.append(head, len(text)).astype(np.int32)
        self.bytes = last[head]
        self.first, self.last = order[head].astype(np.int32), order[self.starts[1:] - 1].astype(np.int32)
        by_byte = np.argsort(self.bytes, kind="stable")
        sizes = np.diff(self.starts)[by_byte]
        self.leads = np.empty(len(head), np.int32)
        self.leads[by_byte] = np.cumsum(sizes) - sizes
        places = np.arange(0, len(text), SAMPLE, dtype=np.int32)
        self.sampled = (np.searchsorted(self.starts, places, "right") - 1).astype(np.int32)
        # The runs of each byte follow each other here.
        self.by_byte = by_byte.astype(np.int32)
        self.groups = np.searchsorted(self.bytes[by_byte], np.arange(257))
        # Neighbouring rows that share ``length`` bytes are the occurrences of one string.
        same = np.arange(1, len(text))
        for offset in [*range(0, length - 7, 8), length - 8]:
            here, above = (self.words[(order[rows] + offset) % len(text)] for rows in (same, same - 1))
            same = same[here == above]
        new = np.ones(len(text), bool)
        new[same] = False
        strings = np.flatnonzero(new)
        by_place = np.repeat(np.array(owners, np.int64), [len(t) + 1 for t in texts])
        least = np.minimum.reduceat(by_place[order], strings)
        self.owners = np.repeat(least, np.diff(np.append(strings, len(text))))

    def _shared(self, at: np.ndarray, words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """How many bytes the text from ``at`` and the pattern from ``wanted`` share, up to ``length``."""
        shared = np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        for offset in range(0, self.length, 8):
            text = np.minimum(at[open_] + offset, len(self.words) - 1)
            differ = self.words[text] ^ words[np.minimum(wanted[open_] + offset, len(words) - 1)]
            equal = differ == 0
            low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
            shared[open_] += np.where(equal, 8, low)
            open_ = open_[equal]
            if not len(open_):
                break
        return np.minimum(shared, self.length)

    def least_owners(self, data: np.ndarray, bounds: np.ndarray, none: int) -> np.ndarray:
        """For each position of the patterns ``data[bounds[i]:bounds[i + 1]]``: the least owner
        of the ``length`` bytes from there on, or ``none``. Patterns are whole UTF-8 or parts of it,
        each followed by a STOP inside ``data``."""
        found = np.full(len(data), none, np.int64)
        words = words_at(data)
        sizes = np.maximum(np.diff(bounds) - self.length, 0)
        lanes = -(-sizes // LANE)
        lane = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = np.repeat(bounds[:-1], lanes) + lane * LANE
        end = np.minimum(begin + LANE + self.length - 1, np.repeat(bounds[1:], lanes) - 1)
        by_size = np.argsort(begin - end, kind="stable")
        begin, end = begin[by_size], end[by_size]
        steps = end - begin
        row, run = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        shared = np.zeros(len(begin), np.int64)
        for step in range(int(steps.max(initial=0))):
            count = len(steps) - int(np.searchsorted(steps[::-1], step, "right"))
            row, run, shared = row[:count], run[:count], shared[:count]
            at = end[:count] - 1 - step
            byte = data[at].astype(np.int64)
            lost = np.flatnonzero(self.bytes[run] != byte)
            if len(lost):
                self._jump(lost, byte[lost], at[lost] + 1, words, row, run, shared)
            known = self.bytes[run] == byte
            row = np.where(known, self.leads[run] + row - self.starts[run], 0)
            run = self.sampled[row // SAMPLE]
            behind = np.flatnonzero(self.starts[run + 1] <= row)
            while len(behind):
                run[behind] += 1
                behind = behind[self.starts[run[behind] + 1] <= row[behind]]
            shared = np.where(known, shared + 1, 0)
            hits = np.flatnonzero(shared >= self.length)
            if len(hits):
                found[at[hits]] = self.owners[row[hits]]
        return found

    def _jump(self, lost: np.ndarray, byte: np.ndarray, rest: np.ndarray, words: np.ndarray,
              row: np.ndarray, run: np.ndarray, shared: np.ndarray) -> None:
        """Moves lanes to the nearest run with their byte that shares more with the rest of the pattern."""
        below, end = self.groups[byte], self.groups[byte + 1]
        size = int((end - below).max(initial=0))
        # Binary search for the first run of the byte at or after the lane's own, in all lanes at once.
        for step in (1 << i for i in reversed(range(size.bit_length()))):
            probe = below + step - 1
            below = np.where((probe < end) & (self.by_byte[np.minimum(probe, end - 1)] < run[lost]), probe + 1, below)
        runs = [self.by_byte[np.clip(below - 1, 0, None)], self.by_byte[np.minimum(below, len(self.by_byte) - 1)]]
        lengths = [np.where(self.bytes[r] == byte, self._shared(at[r], words, rest), -1)
                   for r, at in zip(runs, (self.last, self.first), strict=True)]
        above = lengths[0] >= lengths[1]
        run[lost] = np.where(above, *runs)
        row[lost] = np.where(above, self.starts[runs[0] + 1] - 1, self.starts[runs[1]])
        shared[lost] = np.maximum(*lengths)
