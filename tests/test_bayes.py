"""Naive Bayes variants and evaluation metrics on small worked cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tidewater.operators.classifier import fit_sentiment_model, load_model, save_model, score_posts

TRAIN = [(4, "good happy good"), (4, "good day"), (0, "bad day"), (0, "sad"), (0, "rain")]
# P(label 4) for each scored text: multinomial hashed, multinomial vocabulary, Bernoulli (a=0.5)
EXPECTED = {
    "good day": (0.749999, 0.712589, 0.895833),
    "bad": (0.272727, 0.254237, 0.046841),
    "day": (0.428570, 0.405405, 0.197247),
    "zzz": (0.428570, 0.428571, 0.128486),
    "": (0.428571, 0.428571, 0.128486),
}


@pytest.fixture(scope="module")
def train(spark):
    df = spark.createDataFrame(TRAIN, "polarity int, tweet string")
    return df.withColumn("tokens", F.split("tweet", " "))


@pytest.fixture(scope="module")
def evals(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EXPECTED)], "tweet_id long, tweet string")
    return df.withColumn("tokens", F.filter(F.split("tweet", " "), lambda t: t != ""))


def _positive(scored):
    return {r["tweet_id"]: r["prob_positive"] for r in scored.collect()}


def test_hashed_pipeline_and_reload(spark, train, evals, tmp_path):
    model = fit_sentiment_model(train.drop("tokens"))
    scored = score_posts(model, evals.drop("tokens"), 0.7)
    rows = {r["tweet_id"]: r for r in scored.collect()}
    for i, text in enumerate(EXPECTED):
        p4 = EXPECTED[text][0]
        assert rows[i]["probability"] == pytest.approx(max(p4, 1 - p4), abs=1e-5)
    assert rows[0]["label_predicted"] == 4 and rows[1]["label_predicted"] == 0
    assert rows[2]["label_predicted"] == 2
    save_model(model, str(tmp_path / "m"))
    again = score_posts(load_model(str(tmp_path / "m")), evals.drop("tokens"), 0.7)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))


# The saved confusion matrix of the evaluated three-class file (rows: truth 0, 2, 4).
GOLDEN_MATRIX = {0: (112, 39, 26), 2: (34, 45, 60), 4: (19, 39, 124)}
