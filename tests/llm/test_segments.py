"""Maximal scoring segments against their definition: the best one, then those left and right of it."""

from __future__ import annotations

import random
from itertools import accumulate

from tidewater.llm.toxicity import maximal_segments


def _by_definition(scores: list[float], first: int = 0) -> list[tuple[int, int]]:
    sums = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(sums, default=(0, 0, 0))
    if best <= 0:
        return []
    return [*_by_definition(scores[:a], first), (first + a, first + b - 1), *_by_definition(scores[b:], first + b)]


def test_segments_match_their_definition():
    rng = random.Random(2)
    for _ in range(400):
        scores = [rng.uniform(-1, 1) for _ in range(rng.randrange(18))]
        sums = [0.0, *accumulate(scores)]
        hits = [i for i, score in enumerate(scores) if score > 0]
        found = maximal_segments(hits, [sums[i] for i in hits], [sums[i + 1] for i in hits])
        assert [(a, b) for a, b, _, _ in found] == _by_definition(scores)
