"""Removal of repeated bytes against a plain version, on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm.long_matches import drop_long_matches
from tidewater.llm.run_index import END, GAP, STOP, RunIndex, suffix_order, words_at

FIELDS = "doc_id long, text string, n_spans int, doc string, first string"


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [rng.choice(["ab", "déjà", "日本", "storm"]) + str(rng.randrange(60)) for _ in range(80)]
    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))
    shared = [some(30) for _ in range(4)]
    mixed = [f"{some(4)} {rng.choice(shared)[rng.randrange(40):rng.randrange(60, 150)]}{some(5)}" for _ in range(25)]
    edited = [shared[0][:i] + "#" + shared[0][i + 1:] for i in range(3, 150, 20)]
    return [*mixed, *edited, shared[0], shared[0], None, "", "x", "a" * 300, "b" + "a" * 70, "ab" * 90, some(2000),
            "y" * 49, "y" * 49, "z" * 50, "z" * 50]


def _expected(rows: list[tuple], length: int) -> list[tuple]:
    owner: dict[bytes, int] = {}
    texts = [(key, (text or "").encode()) for key, text, *_ in rows]
    for key, text in texts:
        for i in range(len(text) - length + 1 if key is not None else 0):
            owner[text[i:i + length]] = min(owner.get(text[i:i + length], key), key)
    result = []
    for key, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1 if key is not None else 0):
            if owner[text[i:i + length]] < key:
                gone[i + 1:i + 1 + length] = True
        kept = bytes(b for b, g in zip(text, gone[1:-1], strict=True) if not g)
        result.append((key, int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return sorted(result, key=str)


@pytest.mark.parametrize("length", [50, 17])
def test_repeated_bytes_go_and_all_else_stays(spark, length):
    texts = _texts(length)
    rows = [(3 * i - 9, text, 7, "d", None) for i, text in enumerate(texts)]
    random.Random(3).shuffle(rows)
    # Repeated rows, another text under a known key, and a row without a key.
    rows += [rows[0], (rows[1][0], texts[0], 7, "d", None), (None, texts[2], 7, None, "f")]
    got = drop_long_matches(spark.createDataFrame(rows, FIELDS).repartition(4), length=length)
    assert set(got.columns) == {"doc_id", "text", "n_spans", "doc", "first", "kept", "n_removed"}
    found = [(r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
    assert sorted(found, key=str) == _expected(rows, length) and sum(n > 0 for _, n, *_ in found) > 20


def test_empty_table(spark):
    assert drop_long_matches(spark.createDataFrame([], FIELDS)).collect() == []


def test_index_finds_every_string_and_its_least_owner():
    rng = random.Random(1)
    for length in (8, 10, 13):
        texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))).encode()
                 for letters in ["ab", "abcd efgh", "a"] * 3]
        owners = [rng.randrange(20) for _ in texts]
        joined = bytes([GAP]).join(texts) + bytes([END])
        order = sorted(range(len(joined)), key=lambda i: joined[i:])
        assert suffix_order(words_at(np.frombuffer(joined, np.uint8))).tolist() == order
        patterns = [b"".join(rng.choice(texts)[:rng.randrange(80)] for _ in range(i)) + b"zab" for i in range(12)]
        data = b"".join(p + bytes([STOP]) for p in patterns)
        bounds = np.cumsum([0, *(len(p) + 1 for p in patterns)])
        found = RunIndex(texts, owners, length).least_owners(np.frombuffer(data, np.uint8), bounds, 99)
        for pattern, start in zip(patterns, bounds, strict=False):
            for i in range(len(pattern)):
                part = pattern[i:i + length]
                least = min((o for t, o in zip(texts, owners, strict=True) if part in t), default=99)
                assert found[start + i] == (least if len(part) == length else 99)
