"""Jobs without SQL of their own: brute-force versions, round trips and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import bayes_jobs, sentiment, streams, text_features
from tidewater.sources.posts import parse_post_json
from tidewater.sources.tables import read_table


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed value."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[whole:]
    k = 0
    for i, byte in enumerate(tail):
        k |= byte << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_counts_brute_force(spark, sf0001):
    tokens = {r["tweet_id"]: r["tokens"] for r in text_features.cleanse_posts(spark, sf0001).collect()}
    for row in text_features.hashed_term_counts(spark, sf0001).collect():
        counts: dict[int, float] = {}
        for t in tokens[row["tweet_id"]]:
            idx = murmur3_32(t.encode("utf-8")) % (1 << 18)
            counts[idx] = counts.get(idx, 0.0) + 1.0
        assert row["indices"] == sorted(counts)
        assert row["counts"] == [counts[i] for i in sorted(counts)]


def test_classify_posts_laws(spark, sf0001):
    rows = sentiment.classify_posts(spark, sf0001).collect()
    assert len(rows) == read_table(spark, sf0001, "eval_posts").count()
    by_text = {}
    for r in rows:
        assert 0.5 <= r["probability"] <= 1.0
        assert (r["label_predicted"] == 2) == (r["probability"] < 0.7)
        assert r["label_predicted"] in (0, 2, 4)
        if r["tweet"] is not None:
            by_text.setdefault(r["tweet"], set()).add((r["label_predicted"], r["probability"]))
    assert all(len(v) == 1 for v in by_text.values())


def test_training_and_evaluation_reports(spark, sf0001):
    report = sentiment.train_sentiment_model(spark, sf0001).first()
    assert 0 <= report["correct"] <= report["total"]
    evaluation = sentiment.evaluate_saved_model(spark, sf0001).first()
    assert evaluation["total"] == read_table(spark, sf0001, "eval_posts").count()
    assert 0 <= evaluation["correct"] <= evaluation["total"]


def test_reload_scores_identical(spark, sf0001):
    rows = sentiment.reload_model_scores(spark, sf0001).collect()
    assert rows and all(r["label_before"] == r["label_after"]
                        and r["probability_before"] == r["probability_after"] for r in rows)


def test_search_and_score(spark, sf0001):
    with pytest.raises(ValueError):
        sentiment.search_and_score(spark, sf0001, keyword="  ")
    rows = sentiment.search_and_score(spark, sf0001, keyword="ferry", limit=5).collect()
    assert len(rows) <= 5 and len({r["_id"] for r in rows}) == len(rows)
    assert all(r["tweet"].isascii() and r["query"] == "ferry" for r in rows)
    feed = parse_post_json(read_table(spark, sf0001, "post_json")).posts
    ids = {r["_id"] for r in rows}
    matching = feed.where((F.col("lang") == "en")
                          & F.lower("text").rlike(r"(^|[^\p{L}\p{N}_])ferry([^\p{L}\p{N}_]|$)"))
    top = sorted({r["tweet_id"] for r in matching.collect()}, reverse=True)[:5]
    assert ids == {str(i) for i in top}


def test_live_feed_equals_relay_then_scoring(spark, sf0001):
    from tidewater.operators.classifier import load_model
    from tidewater.operators.keyed import latest_per_key
    from tidewater.streaming import feeds
    live = sorted(map(tuple, streams.live_feed_sentiment(spark, sf0001).collect()))
    model = load_model(sentiment.trained_model_path(spark, sf0001))
    payloads = read_table(spark, sf0001, "post_json")
    scored = feeds.score_wire_lines(feeds.relay_lines(payloads), model).where(~F.col("quarantined"))
    expected = latest_per_key(scored.drop("quarantined"), "_id", "received_at").select(
        "_id", "date", "query", "user", "tweet", "polarity", "probability")
    assert live == sorted(map(tuple, expected.collect()))
    assert len({r[0] for r in live}) == len(live) > 0


def test_forest_separates_separable_posts(spark):
    rows = [(i, 4 if i % 2 else 0, "glad sunny joy" if i % 2 else "gloomy rain grief")
            for i in range(200)]
    posts = spark.createDataFrame(rows, "tweet_id long, polarity int, tweet string")
    result = bayes_jobs.random_forest_accuracy(posts, trees=5, max_depth=5).first()
    assert result["total"] > 0 and result["accuracy"] == 1.0


def test_presence_model_sizes(spark, sf0001):
    result = bayes_jobs.train_presence_model(spark, sf0001).first()
    rows = read_table(spark, sf0001, "labelled_posts").count()
    assert result["total"] == round(0.5 * rows)
    assert 0 <= result["correct"] <= result["total"]


def test_sentiment_by_handle(spark, sf0001):
    rows = sentiment.sentiment_by_handle(spark, sf0001).collect()
    assert sum(r["rows"] for r in rows) == read_table(spark, sf0001, "labelled_posts").count()
    shares: dict = {}
    for r in rows:
        shares[r["user"]] = shares.get(r["user"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_search_rerun_replaces_rows(spark, sf0001, tmp_path):
    from tidewater.streaming import store
    out = str(tmp_path / "search")
    first = sentiment.search_and_score(spark, sf0001, keyword="heatwave", limit=3, out_dir=out)
    second = sentiment.search_and_score(spark, sf0001, keyword="Heatwave", limit=3, out_dir=out)
    assert first.count() == second.count()
    latest = store.read_latest(spark, f"{out}/predictions").collect()
    assert len(latest) == len({r["_id"] for r in latest}) == second.count()
    assert {r["query"] for r in latest} == {"Heatwave"}
    assert store.next_batch_id(spark, f"{out}/predictions") == 2


def test_majority_vote_counts_tree_votes(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.linalg import Vectors
    rows = [(float(i % 3), Vectors.dense([i % 3 + (i % 7) / 10.0, (i * 5) % 11])) for i in range(300)]
    df = spark.createDataFrame(rows, ["label", "features"])
    forest = RandomForestClassifier(numTrees=7, maxDepth=3, seed=1).fit(df)
    voted = bayes_jobs.majority_vote(forest, df, "vote").collect()
    trees = forest.trees
    for row in voted[:40]:
        preds = [t.predict(row["features"]) for t in trees]
        counts = [preds.count(float(c)) for c in range(forest.numClasses)]
        assert row["vote"] == float(counts.index(max(counts)))


def test_keyword_searches_share_a_lasting_store(spark, sf0001, tmp_path):
    out = str(tmp_path / "store")
    both = sentiment.keyword_search_store(spark, sf0001, store_dir=out).collect()
    alone = {k: {r["_id"] for r in sentiment.search_and_score(spark, sf0001, k).collect()} for k in ("heatwave", "rain")}
    assert {r["_id"] for r in both} == alone["heatwave"] | alone["rain"] and len(both) == len({r["_id"] for r in both})
    assert all(r["query"] == ("rain" if r["_id"] in alone["rain"] else "heatwave") for r in both)
    again = sentiment.keyword_search_store(spark, sf0001, ("rain",), out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, both))


def test_saved_presence_model_scores_without_a_new_fit(spark, sf0001):
    path = f"{bayes_jobs.fit_presence_model(spark, sf0001)}/model"
    scores = bayes_jobs.saved_presence_model_scores(spark, sf0001, path).collect()
    assert len(scores) == spark.read.parquet(f"{sf0001}/eval_posts.parquet").count()
    assert all((r["label_predicted"] == 2) == (r["probability"] < 0.7) for r in scores)
    assert sorted(map(str, scores)) == sorted(map(str, bayes_jobs.saved_presence_model_scores(spark, sf0001, path).collect()))


def test_contacts_are_shown_without_the_fields_left_out(spark, sf0001):
    from tidewater.plans import contacts
    shown = contacts.find_contacts_without_address(spark, sf0001)
    stored = spark.read.parquet(f"{sf0001}/contacts.parquet")
    assert shown.columns == [c for c in stored.columns if c != "address"] and shown.count() == stored.count()
