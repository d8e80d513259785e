"""The sentiment jobs: train and save the classifier, score a table, test
mode on the three-class evaluation posts, save-and-reload check, and keyword
search with scoring and upsert into the prediction store.

The prediction store is a keyed table of ``_id, date, query, user, tweet,
polarity, probability``: each write appends one batch folder, and readers
resolve the newest row per ``_id`` (see ``tidewater.streaming.store``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import contains_any_word, fold_to_ascii
from tidewater.operators import classifier, metrics, sampling
from tidewater.session import run_dir
from tidewater.sources.files import write_csv
from tidewater.sources.posts import parse_post_json
from tidewater.sources.tables import read_table
from tidewater.streaming import store

THRESHOLD = 0.7
TRAIN_SEED = 42


@dataclass
class TrainedModel:
    path: str
    report: DataFrame


def _training_posts(posts: DataFrame, sample_size: int, test_fraction: float, seed: int) -> DataFrame:
    """A sample of the posts with ``is_test``, written once for all the passes of a fit."""
    split = sampling.split_random(sampling.sample_about(posts, sample_size, seed), test_fraction, seed)
    path = run_dir(posts.sparkSession, "training-posts")
    split.write.parquet(path)
    return posts.sparkSession.read.schema(split.schema).parquet(path)


def train_sentiment(posts: DataFrame, model_path: str, sample_size: int = 20000,
                    test_fraction: float = 0.3, seed: int = TRAIN_SEED) -> TrainedModel:
    """Samples about ``sample_size`` posts (0: all), holds ``test_fraction``
    out at random, fits the classifier on the rest and saves it.

    Next to the model folder it writes the label table
    (``label_id, label_predicted``, CSV with header) and the held-out
    evaluation report (``total, correct, accuracy``).
    """
    spark = posts.sparkSession
    split = _training_posts(posts, sample_size, test_fraction, seed)
    model = classifier.fit_sentiment_model(split.where(~F.col("is_test")))
    classifier.save_model(model, model_path)
    labels = classifier.model_labels(model)
    spark.createDataFrame([(float(i), str(lab)) for i, lab in enumerate(labels)],
                          "label_id double, label_predicted string") \
        .write.mode("overwrite").option("header", True).csv(f"{model_path}_labels")
    held_out = classifier.score_posts(model, split.where(F.col("is_test")), THRESHOLD)
    report = metrics.accuracy(held_out, "polarity", "predicted")
    report.write.mode("overwrite").json(f"{model_path}_report")
    return TrainedModel(model_path, spark.read.schema(
        "total long, correct long, accuracy double").json(f"{model_path}_report"))


_TRAINED: dict[tuple, str] = {}


def trained_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Trains the classifier on the labelled posts once per session and
    tables folder, and returns where it was saved."""
    key = (id(spark), tables_dir)
    if key not in _TRAINED:
        path = f"{run_dir(spark, 'sentiment-model')}/model"
        train_sentiment(read_table(spark, tables_dir, "labelled_posts"), path)
        _TRAINED[key] = path
    return _TRAINED[key]


def train_sentiment_model(spark: SparkSession, tables_dir: str, sample_size: int = 20000,
                          test_fraction: float = 0.3) -> DataFrame:
    """Trains and saves the classifier; returns the held-out accuracy row."""
    path = f"{run_dir(spark, 'sentiment-model')}/model"
    trained = train_sentiment(read_table(spark, tables_dir, "labelled_posts"), path,
                              sample_size, test_fraction)
    _TRAINED[(id(spark), tables_dir)] = path
    return trained.report


def classify(model: PipelineModel, posts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scored posts: ``tweet_id, label, date, query, user, tweet,
    label_predicted, probability``."""
    scored = classifier.score_posts(model, posts, threshold)
    return scored.select("tweet_id", F.col("polarity").alias("label"),
                         F.col("created_at").alias("date"), "query",
                         F.col("screen_name").alias("user"), "tweet",
                         "label_predicted", "probability")


def classify_posts(spark: SparkSession, tables_dir: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Scores the evaluation posts with the saved classifier."""
    model = classifier.load_model(trained_model_path(spark, tables_dir))
    return classify(model, read_table(spark, tables_dir, "eval_posts"), threshold)


def sentiment_by_handle(spark: SparkSession, tables_dir: str,
                        threshold: float = THRESHOLD) -> DataFrame:
    """Predicted polarity mix per author handle over every labelled post.

    ``user, label_predicted, rows, share``. The grouping is combined inside
    each task first, so a handle writing a large share of all posts adds one
    partial row per task; the share window then runs over at most three rows
    per handle.
    """
    from pyspark.sql.window import Window
    model = classifier.load_model(trained_model_path(spark, tables_dir))
    scored = classify(model, read_table(spark, tables_dir, "labelled_posts"), threshold)
    counts = scored.groupBy("user", "label_predicted").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("user")))


def prediction_record(scored: DataFrame) -> DataFrame:
    """The prediction-store row: ``_id`` is the tweet id as text, the
    probability is stored as float."""
    return scored.select(F.col("tweet_id").cast("string").alias("_id"), "date", "query", "user",
                         "tweet", F.col("label_predicted").cast("int").alias("polarity"),
                         F.col("probability").cast("float").alias("probability"))


def evaluate_saved(model: PipelineModel, posts: DataFrame, out_dir: str,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Test mode: scores labelled posts, writes the scored rows (CSV export
    and the test prediction store), the accuracy report, the confusion
    matrix and the classification report; returns the accuracy row."""
    spark = posts.sparkSession
    scored = classify(model, posts, threshold)
    scored.write.parquet(f"{out_dir}/scored")
    rows = spark.read.parquet(f"{out_dir}/scored")
    rows.select("label", "tweet_id", "date", "user", "tweet", "label_predicted", "probability") \
        .write.option("header", True).option("escape", '"').csv(f"{out_dir}/export")
    store.write_batch(prediction_record(rows), f"{out_dir}/test_predictions", 0)
    report = metrics.accuracy(rows, "label", "label_predicted")
    report.write.json(f"{out_dir}/evaluation")
    cm = metrics.confusion_matrix(rows, "label", "label_predicted")
    cm.write.json(f"{out_dir}/confusion_matrix")
    metrics.classification_report(cm).write.json(f"{out_dir}/classification_report")
    return spark.read.schema("total long, correct long, accuracy double").json(
        f"{out_dir}/evaluation")


def evaluate_saved_model(spark: SparkSession, tables_dir: str,
                         threshold: float = THRESHOLD) -> DataFrame:
    """Test mode over the evaluation posts; returns the accuracy row."""
    model = classifier.load_model(trained_model_path(spark, tables_dir))
    return evaluate_saved(model, read_table(spark, tables_dir, "eval_posts"),
                          run_dir(spark, "evaluate"), threshold)


def reload_model_scores(spark: SparkSession, tables_dir: str,
                        threshold: float = THRESHOLD) -> DataFrame:
    """Scores the evaluation posts with the trained model and with the same
    model saved and loaded back, side by side in one pass (no join)."""
    root = run_dir(spark, "reload")
    labelled = read_table(spark, tables_dir, "labelled_posts")
    split = _training_posts(labelled, 20000, 0.3, TRAIN_SEED)
    model = classifier.fit_sentiment_model(split.where(~F.col("is_test")))
    classifier.save_model(model, f"{root}/model")
    reloaded = classifier.load_model(f"{root}/model")
    evals = read_table(spark, tables_dir, "eval_posts")
    first = classifier.score_posts(model, evals, threshold).select(
        *evals.columns, F.col("label_predicted").alias("label_before"),
        F.col("probability").alias("probability_before"))
    second = classifier.score_posts(reloaded, first, threshold)
    return second.select("tweet_id", "label_before",
                         F.col("label_predicted").alias("label_after"),
                         "probability_before", F.col("probability").alias("probability_after"))


def search_posts(feed: DataFrame, keyword: str, limit: int = 100, lang: str = "en") -> DataFrame:
    """The ``limit`` newest (largest id) feed posts in ``lang`` containing the
    keyword as a whole token, one row per id (its earliest received copy)."""
    if keyword is None or not keyword.strip():
        raise ValueError("a search keyword is required")
    hits = feed.where((F.col("lang") == lang) & contains_any_word("text", [keyword.strip()]))
    first_copy = hits.groupBy("tweet_id").agg(
        F.min_by(F.struct(*[c for c in hits.columns if c != "tweet_id"]),
                 F.col("received_at")).alias("_p"))
    newest = first_copy.orderBy(F.col("tweet_id").desc()).limit(limit)
    return newest.select("tweet_id", "_p.*")


def search_and_score(spark: SparkSession, tables_dir: str, keyword: str = "heatwave",
                     limit: int = 100, threshold: float = THRESHOLD,
                     out_dir: str | None = None) -> DataFrame:
    """Keyword search over the post feed, ASCII folding, scoring, upsert into
    the prediction store by ``_id`` and a time-stamped CSV export."""
    feed = parse_post_json(read_table(spark, tables_dir, "post_json")).posts
    chosen = search_posts(feed, keyword, limit)
    posts = chosen.select("tweet_id", F.lit(None).cast("int").alias("polarity"),
                          "created_at", F.lit(keyword).alias("query"), "screen_name",
                          fold_to_ascii("text").alias("tweet"))
    model = classifier.load_model(trained_model_path(spark, tables_dir))
    records = prediction_record(classify(model, posts, threshold))
    root = out_dir or run_dir(spark, "search")
    batch_id = store.next_batch_id(spark, f"{root}/predictions")
    written = spark.read.parquet(store.write_batch(records, f"{root}/predictions", batch_id))
    current = store.read_latest(spark, f"{root}/predictions")
    mine = current.join(written.select("_id"), "_id", "left_semi")
    try:
        write_csv(mine, f"{root}/export", stamped=True)
    except AnalysisException:
        # Two runs within the same second: keep both exports apart.
        write_csv(mine, f"{root}/export_{batch_id}", stamped=True)
    return mine


def keyword_search_store(spark: SparkSession, tables_dir: str, keywords: tuple[str, ...] = ("heatwave", "rain"),
                         store_dir: str | None = None) -> DataFrame:
    """Searches the feed for each keyword in a run of its own; returns the store they share.

    ``store_dir`` keeps the predictions and the exports between calls; without
    it the store starts empty. A post found again is replaced whole.
    """
    root = store_dir or run_dir(spark, "keyword-search")
    for keyword in keywords:
        search_and_score(spark, tables_dir, keyword, out_dir=root)
    return store.read_latest(spark, f"{root}/predictions")
