"""The corpus operators against plain versions of what they compute, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import (bpe, embeddings, graph_index, html_text, mixing, quality, repeats, simhash,
                           token_files, toxicity, warc)
from tidewater.llm.words import text_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string, shard int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "日本", "#$", "A b"]
    long = [rng.choice(words) for _ in range(160)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 90))) for _ in range(12)]
    return [*texts, None, "", " \n\t ", "one", " ".join(long), " ".join(long), " ".join([*long[:80], "x", *long[81:]]),
            "\n".join(" ".join(long[i:i + 20]) for i in range(0, 160, 20)), "same words again " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty texts, copies, repeated rows and columns with names used inside."""
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "r", i) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, rows[4][1], "s1", None, None)], DOCS)


def test_repeated_windows_go_and_all_else_stays(docs):
    seen: dict[tuple, int] = {}
    rows = docs.collect()
    split = [WORD.findall(r.text or "") for r in rows]
    for r, words in zip(rows, split, strict=True):
        for i in range(len(words) - 49 if r.doc_id is not None else 0):
            key = tuple(words[i:i + 50])
            seen[key] = min(seen.get(key, r.doc_id), r.doc_id)
    expected = []
    for r, words in zip(rows, split, strict=True):
        gone = {j for i in range(len(words) - 49 if r.doc_id is not None else 0)
                if seen[tuple(words[i:i + 50])] < r.doc_id for j in range(i, i + 50)}
        expected.append((r.doc_id, len(gone), [w for i, w in enumerate(words) if i not in gone]))
    got = [(r.doc_id, r.n_removed, WORD.findall(r.text or "")) for r in repeats.drop_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(n for _, n, _ in got)


def test_masks_cover_every_set_of_bits():
    rng = random.Random(1)
    for radius in (1, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(500):
            bits = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(bits & mask == 0 for mask in masks)


def test_near_copies_keep_one_document(docs, spark):
    groups = {r.doc_id: r.component for r in simhash.simhash_groups(docs).where("doc_id is not null").collect()}
    assert groups[17] == groups[16] and groups[12] == groups[13] == groups[14] == 12
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()))
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(docs):
    weights = mixing.cycled_weights(docs)
    rows = mixing.mix_to_weights(docs, weights).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_to_weights(docs, weights).collect()))
    taken: dict[tuple, int] = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(total - target) <= 1 for (_, target), total in taken.items())
    mixed = mixing.mixed_documents(docs, weights)
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_lines_of_many_documents_are_removed(spark):
    rows = [(i, f"unique words of number {i} are {' '.join(f'u{i}x{j}' for j in range(9))}\nAccept all cookies", "a")
            for i in range(40)] + [(40, "accept  ALL cookies\n" * 4, "a"), (41, None, "a"), (42, "short", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = {r.doc_id: r for r in quality.quality_rules(table).collect()}
    assert [i for i, r in verdicts.items() if not r.kept] and all(verdicts[i].kept for i in range(40))
    assert not any(verdicts[i].kept for i in (40, 41, 42)) and verdicts[40].n_dup_lines == 3
    assert not any("cookies" in r.text for r in quality.drop_rejected(table).collect())


def test_small_sources_have_frequent_lines_too(spark):
    rows = [(i, " ".join(f"u{i}x{j}" for j in range(30)) + "\nAll rights reserved" * (i < 4) + "\nRead on" * (i > 9), "a")
            for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.n_line_words for r in quality.quality_rules(table).collect()} == {
        i: 3 * (i < 4) for i in range(12)}


def test_near_copies_are_not_each_others_boilerplate(spark):
    rng = random.Random(4)
    def lines(n):
        return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(n)]
    base, rows = lines(8), []
    for i in range(300):
        words = "\n".join(base).split(" ")
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words), "a"))
    rows += [(i, "\n".join([*lines(4), "Accept all cookies"]), "a") for i in range(300, 360)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = {r.doc_id: r for r in quality.quality_rules(table).collect()}
    assert all(verdicts[i].kept and not verdicts[i].n_line_words for i in range(300))
    assert all(verdicts[i].kept and verdicts[i].n_line_words == 3 for i in range(300, 360))


def test_bpe_gives_the_librarys_ids_and_the_text_back():
    import tiktoken
    codec = bpe.Codec(bpe.read_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN.pattern, mergeable_ranks=codec.ids, special_tokens={})
    rng = random.Random(2)
    texts = [*_texts(), "a" * 5000 + "!", "don't  we'll\r\n", "x  y \x85\n z",
             *("".join(rng.choice("ab c\n\t  'sé日1!\x1c") for _ in range(30)) for _ in range(200))]
    for group in text_groups(pa.array(texts, pa.string())):
        packed = codec.encode(group)
        for text, ids, back in zip(texts[group.first:], packed, codec.decode(packed), strict=False):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
            assert back == (text or "").encode()


def test_token_files_give_every_document_back(docs, spark, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k))
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert ids == tokenizer.encode(texts[r.key] or "", add_special_tokens=False).ids + [2] and r.start == at
        at += len(ids)


def test_archives_keep_one_payload_of_equal_pages(spark, tmp_path):
    page = "<p>" + "é" * 600
    rows = [(1, page, "http://a/ b"), (2, page, None), (3, "short", "u"), (4, "short", "u"), (5, None, "u"), (None, page, "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {
        "page:1": "page:2", "page:2": None, "page:3": None, "page:4": None, "page:5": None, "page:": "page:2"}
    assert got["page:1"].record_type == "revisit" and got["page:1"].payload is None
    assert bytes(got["page:2"].payload) == page.encode() and not any(r.error for r in got.values())
    assert got["page:1"].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    files = [f for f in (tmp_path / "w").glob("part-*") if f.stat().st_size]
    assert any(r["error"] for r in warc.read_archive(files[0].read_bytes()[:-30]))


def test_segments_and_toxic_documents(spark):
    assert toxicity.maximal_segments([0, 2, 6], [0, 2, -2], [3, 5, -1]) == [[0, 2, 0, 5], [6, 6, -2, -1]]
    # Made-up texts for the test.
    rows = [(i, " ".join(f"plain{(i * 7 + j) % 50}" for j in range(40)).replace("plain", "word" if i % 2 else "text")
             + (" you vile wretch" if i % 5 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400)) and 0 <= scores[None] < 0.3


def test_main_text_leaves_out_everything_around_the_article():
    page = ("<header><p>The daily site for all of you.</p></header><div class='content'><h2>Storm</h2><p>The storm "
            "reached the <a href=x>coast</a> at noon &amp; went on.<p>Short.</div><div class=comments><p>I like "
            "this article a lot, thanks for writing it.</p></div><footer>(c)</footer>")
    assert html_text.main_text(page) == "Storm\n\nThe storm reached the coast at noon & went on.\n\nShort."
    assert html_text.minimum_cut([3, -1, 2], [(0, 1, 1), (1, 2, 1)]) == [True, True, True]
    assert [html_text.main_text(t) for t in ("", "<", "<script>x")] == ["", "", ""]


@pytest.mark.parametrize("wrapper", [
    "body style='overflow:hidden'", "div aria-hidden=false", "div class='has-sidebar overflow-hidden'",
    "div class=widget><article class='post tag-search'"])
def test_wrappers_dont_hide_the_article(wrapper):
    text = "The storm reached the coast at noon and went on to the north."
    assert html_text.main_text(f"<{wrapper}><p>{text}</p>") == text
    for hidden in ("hidden", "aria-hidden='true'", "style='color:red; display: none'", "class=site-footer"):
        assert html_text.main_text(f"<{wrapper}><div {hidden}><p>{text}</p></div>") == ""


def test_short_paragraphs_stay_between_their_siblings():
    long = "The storm reached the coast at noon and went on to the north, where it lost its force by night."
    assert html_text.main_text(f"<div><p>{long}</p><p>Why</p><p>{long}</p></div>") == f"{long}\n\nWhy\n\n{long}"


def test_links_are_found_where_the_graph_fails():
    rng = np.random.default_rng(5)
    points = embeddings._unit(np.repeat(rng.normal(size=(400, 16)), 2, axis=0) + 0.01 * rng.normal(size=(800, 16)))
    unlinked = [np.full_like(level, -1) for level in graph_index.build(points.astype(np.float32))]
    a, _ = embeddings.find_links(points, unlinked, points, 0.95)
    assert len(a) == (points @ points.T >= 0.95).sum()


def test_graph_finds_nearly_all_links():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    points = embeddings._unit(np.repeat(centres, 8, axis=0) + 0.1 * rng.normal(size=(1200, 16)))
    rng.shuffle(points)
    levels = graph_index.build(points.astype(np.float32))
    a, b = embeddings.find_links(points, levels, points, 0.95)
    assert (points @ points.T >= 0.95).sum() * 0.9 <= len(a) == len(set(zip(a.tolist(), b.tolist(), strict=True)))


def test_links_of_a_dense_group_come_in_slices(monkeypatch):
    monkeypatch.setattr(embeddings, "COMPARED", 9000)
    monkeypatch.setattr(embeddings, "CHECKED", 5000)
    rng = np.random.default_rng(4)
    points = embeddings._unit(np.ones((900, 8)) + 0.01 * rng.normal(size=(900, 8)))
    levels = graph_index.build(points.astype(np.float32))
    slices = list(embeddings.link_slices(points, levels, points, 0.95))
    assert max(len(a) for a, _ in slices) <= 5000 and sum(len(a) for a, _ in slices) == 900 * 900


def test_a_shard_is_put_together_from_its_strips(monkeypatch):
    monkeypatch.setattr(embeddings, "STRIP_VECTORS", 130)
    vectors = np.random.default_rng(2).normal(size=(500, 6))
    ids = np.arange(500)
    rows = pa.table({"dim": np.full(500, 6, np.int32), "part": np.zeros(500, np.int32), "node": ids,
                     "copies": ids + 1, "vector": list(vectors)})
    strips = embeddings._pack(True)(rows).to_pylist()
    shard = embeddings.Shard(strips)
    assert len(strips) == 4 and (shard.ids == ids).all() and (shard.copies == ids + 1).all()
    assert np.allclose(shard.vectors, embeddings._unit(vectors))
    expected = graph_index.build(embeddings._unit(vectors).astype(np.float32))
    assert all((a == b).all() for a, b in zip(shard.levels, expected, strict=True))


def test_embedding_links_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(embeddings, "TURN_BLOCKS", 3)
    rng = np.random.default_rng(9)
    points = np.repeat(rng.normal(size=(60, 12)), 5, axis=0) + 0.05 * rng.normal(size=(300, 12))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    near = embeddings._unit(points) @ embeddings._unit(points).T >= 0.95
    reached = near
    while ((more := reached @ near) != reached).any():
        reached = more
    for kind in ("double", "float"):
        got = embeddings.link_embeddings(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"))
        assert sorted(map(tuple, got.collect())) == [
            (i, int(near[i].sum()) - 1, int(reached[i].argmax())) for i in range(300)]


def test_embedding_groups(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.1]), (4, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0])]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7)]
