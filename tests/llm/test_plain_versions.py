"""Fingerprints, mixing targets and text measures against plain versions of each, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tidewater.llm import mixing, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["Ärger", "STORM", "coast", "#tag", "5%", "日本"]) + str(rng.randrange(40))
                      for _ in range(rng.randrange(1, 80))) for _ in range(40)]
    texts += [t.replace(" ", "\n", 3).upper() if i % 2 else f"{t} end" for i, t in enumerate(texts[:20])]
    texts += ["a b c\na b c\n \n \na b c ", "one two three four five " * 4, "x", "", " \n ", None]
    # Source c has the largest weight and little text.
    return [(i, text, "c" if i in (4, 50) else rng.choice(["a", "b", "d", None])) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def _fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    prints = {i: _fingerprint(text) for i, text, _ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            component[i] = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.print % 2**64, r.component) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}
    assert len(set(component.values())) < len(set(prints.values()))


def test_mixing_targets(docs, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    target: dict = {}
    while True:
        # Sources that reach three times their size stay there; the others share what is left.
        rest = sum(sizes.values()) - sum(target.values())
        free = [s for s in names if s not in target]
        share = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not full:
            break
        target |= full
    target |= share
    source = {i: s for i, _, s in rows}
    got = mixing.mix_to_weights(docs, mixing.cycled_weights(docs)).collect()
    assert len(got) == len(rows) and len(share) < len(names)
    for r in got:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]


def test_text_measures(docs, rows):
    expected = {}
    for i, text, _ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 5)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(repeated))
    got = {r.doc_id: tuple(r[m] for m in quality.METRICS) for r in quality.quality_rules(docs).collect()}
    assert got == expected
