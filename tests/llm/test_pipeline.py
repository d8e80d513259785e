"""The corpus pipeline from end to end, on small invented documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm.bpe import Codec, read_ranks

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, row string, n_removed int, shard int"


def _text(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(6)
    passage = _text(rng, 70)
    texts = [_text(rng, rng.randrange(40, 120)) for _ in range(30)]
    texts += [f"{_text(rng, 30)} {passage} {_text(rng, 30)}" for _ in range(3)]
    # Copies, texts that the quality rules reject, and none at all.
    texts += [texts[0], texts[1], "too short", "again and again " * 40, "", None, None]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), f"row {i}", -i, None) for i, t in enumerate(texts)]
    return [*rows, rows[5]], passage


def test_stages_keep_clean_documents_and_all_columns(spark, documents, tmp_path):
    rows, passage = documents
    docs = spark.createDataFrame(rows, FIELDS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c for c, *_ in docs.dtypes] and set(FIELDS.split(", ")) >= {
            f"{c} {t}".replace("bigint", "long") for c, t in docs.dtypes if c != "tokens"}
        kept[name] = docs.collect()
        docs = spark.createDataFrame(kept[name], docs.schema)
    assert {r.doc_id for r in kept["quality rules"]} == set(range(35))
    assert sorted(r.doc_id for r in kept["near copies"]) == list(range(33))
    stripped = {r.doc_id: r.text for r in kept["repeated passages"]}
    assert [passage in stripped[i] for i in (30, 31, 32)] == [True, False, False] and len(stripped) == 33
    assert all(r.row == f"row {r.doc_id}" and r.n_removed == -r.doc_id for r in kept["source mix"])
    codec = Codec(read_ranks())
    for r in kept["tokens"]:
        assert codec.decode([bytes(r.tokens)]) == [r.text.encode()] and len(r.text) == r.n_chars
        assert np.frombuffer(r.tokens, "<u4").max() < 50_256


def test_tokens_are_decoded_and_compared_with_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert corpus_pipeline.encode(spark, docs, "").columns == ["doc_id", "text", "tokens"]
    monkeypatch.setattr(corpus_pipeline, "encode_texts", lambda docs, **_: docs.selectExpr(
        "*", "CAST('ab' AS binary) AS tokens", "CAST('some test' AS binary) AS decoded"))
    with pytest.raises(Exception, match="don't decode to its text"):
        corpus_pipeline.encode(spark, docs, "").collect()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], FIELDS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
