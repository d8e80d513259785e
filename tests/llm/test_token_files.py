"""Token ids against the tokenizers library, and pair grammars as exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import token_files
from tidewater.llm.words import text_groups

#: Characters and strings that the tokenizer parts, joins or folds in ways of their own.
ODD = [*"abzAZ'sStTreREvemlld'' \n\t,.;<>|/!?0123456789éÉßÄİΣσςªºµ»« ̧̣̱́ͅK’ʼñ中文हिก\x1c\x00\x7f🎉ǅ²½",
       "<|endoftext|>", "</w>", "it's", "'re", "don't", "ẖ", "H̱"]


def test_pieces_give_the_library_s_ids():
    rng = random.Random(4)
    texts = ["".join(rng.choices(ODD, k=rng.randrange(40))) for _ in range(20_000)] + [None, "", "4366089147969128"]
    encoder = token_files.Encoder(token_files.read_tokenizer())
    for group in text_groups(pa.array(texts)):
        ids, bounds = encoder.encode(group)
        expected = encoder.tokenizer.encode_batch([t or "" for t in texts[group.first:group.first + len(bounds) - 1]],
                                                  add_special_tokens=False)
        for i, found in enumerate(expected):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == [*found.ids, token_files.END]


@pytest.mark.parametrize("size", [0, 1, 2, 60, 5000])
@pytest.mark.parametrize("symbols", [[7], [3, 2], [3, 4, 5, 2], list(range(3, 40))])
def test_grammar_expands_to_its_ids_and_leaves_no_frequent_pair(size, symbols):
    ids = np.array(random.Random(size).choices(symbols, k=size), np.int64)
    bounds = np.concatenate([[0], np.flatnonzero(ids == token_files.END) + 1, [size]])
    grammar, places = token_files.compress(ids, bounds, 100)
    assert token_files.expand(grammar).tolist() == ids.tolist()
    for i in range(len(bounds) - 1):
        part = token_files.expand(grammar, places[i], places[i + 1])
        assert part.tolist() == ids[bounds[i]:bounds[i + 1]].tolist()
    for rule, length in enumerate(grammar.lengths):
        whole = token_files.Grammar(np.array([100 + rule]), grammar.rules, grammar.lengths, 100)
        assert len(token_files.expand(whole)) == length
    left = grammar.symbols
    pairs = [(a, b) for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)
             if a != b and token_files.END not in (a, b)]
    assert all(pairs.count(p) < token_files.LEAST_COUNT for p in set(pairs))
