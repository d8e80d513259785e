"""Naive Bayes variants over the labelled posts, scored on the evaluation
posts, and the evaluation reports built on their predictions."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import bayes, metrics, sampling
from tidewater.operators import features as feat
from tidewater.operators.bayes import class_order
from tidewater.operators.forest import Forest, fit_forest
from tidewater.plans.text_features import TFIDF_TERMS, posts, tfidf_features, tokens_of
from tidewater.session import ensure_checkpoint_dir, run_dir

SCORE_COLUMNS = ["tweet_id", "label", "prob_positive", "probability", "label_predicted"]
THRESHOLD = 0.7


def _eval_rows(spark: SparkSession, tables_dir: str, lower_result: bool = True) -> DataFrame:
    return tokens_of(spark, tables_dir, "eval_posts", lower_result).withColumnRenamed(
        "polarity", "label")


def naive_bayes_vocabulary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priors (term NULL) and per-term log probabilities of each class."""
    model = bayes.fit_multinomial(tokens_of(spark, tables_dir))
    return model.log_prob_table()


def vocabulary_scores(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD,
                      keep: list[str] | None = None) -> DataFrame:
    """Eval posts scored by multinomial NB over the training vocabulary."""
    model = bayes.fit_multinomial(tokens_of(spark, tables_dir))
    keep = keep or ["tweet_id", "label"]
    scored = bayes.score(model, _eval_rows(spark, tables_dir), "counts", "tokens", keep)
    return bayes.with_posterior(scored, model.classes, threshold)


def naive_bayes_vocabulary_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation posts scored by the vocabulary naive Bayes model."""
    return vocabulary_scores(spark, tables_dir).select(*SCORE_COLUMNS)


def naive_bayes_hashed_scores(spark: SparkSession, tables_dir: str,
                              threshold: float = THRESHOLD) -> DataFrame:
    """MLlib multinomial NB on 2^18 hashed term counts of every labelled post."""
    train = feat.hashed_features(tokens_of(spark, tables_dir))
    classes = [c for c, _ in class_order(train, "polarity")]
    train = train.withColumn("label_index", _label_index_column(classes))
    model = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0,
                       modelType="multinomial").fit(train)
    evals = feat.hashed_features(_eval_rows(spark, tables_dir))
    scored = model.transform(evals).withColumn("scores", vector_to_array("rawPrediction"))
    return bayes.with_posterior(scored.select("tweet_id", "label", "scores"), classes,
                                threshold).select(*SCORE_COLUMNS)


def bernoulli_nb_scores(spark: SparkSession, tables_dir: str,
                        threshold: float = THRESHOLD) -> DataFrame:
    """Bernoulli NB on word presence over the full training vocabulary."""
    model = bayes.fit_bernoulli(tokens_of(spark, tables_dir))
    scored = bayes.score(model, _eval_rows(spark, tables_dir), "presence", "tokens",
                         ["tweet_id", "label"])
    return bayes.with_posterior(scored, model.classes, threshold).select(*SCORE_COLUMNS)


def _label_index_column(classes: list[int], label_col: str = "polarity"):
    """Class index per label, in label-index order (most frequent first)."""
    pairs = [x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))]
    return F.element_at(F.create_map(*pairs), F.col(label_col))


def tfidf_naive_bayes_scores(spark: SparkSession, tables_dir: str,
                             threshold: float = THRESHOLD) -> DataFrame:
    """Multinomial NB (MLlib, smoothing 1) fed unit-length TF-IDF weights over
    the 2500 most frequent terms; the model is classes x vocabulary, bounded
    by the vocabulary cap."""
    idf, (train, evals) = tfidf_features(tokens_of(spark, tables_dir),
                                         [_eval_rows(spark, tables_dir)], TFIDF_TERMS)
    classes = [c for c, _ in class_order(train, "polarity")]
    model = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0,
                       modelType="multinomial").fit(
        train.withColumn("label_index", _label_index_column(classes)))
    scored = model.transform(evals).withColumn("scores", vector_to_array("rawPrediction"))
    return bayes.with_posterior(scored.select("tweet_id", "label", "scores"), classes,
                                threshold).select(*SCORE_COLUMNS)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation rows by true and predicted polarity, zero cells included."""
    scores = vocabulary_scores(spark, tables_dir)
    return metrics.confusion_matrix(scores, "label", "label_predicted")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return metrics.classification_report(confusion_matrix(spark, tables_dir))


def threshold_effect(spark: SparkSession, tables_dir: str,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Accuracy before and after the neutral fallback at ``threshold``."""
    scores = vocabulary_scores(spark, tables_dir, threshold)
    return metrics.threshold_effect(scores, "label", "predicted", "label_predicted")


def describe_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the winning probability."""
    from tidewater.operators.aggregates import describe
    return describe(vocabulary_scores(spark, tables_dir), "probability")


def polarity_counts_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sentiment mix per search query (NULL query included)."""
    scores = vocabulary_scores(spark, tables_dir, keep=["tweet_id", "label", "query"])
    counts = scores.groupBy("query", "label_predicted").agg(F.count(F.lit(1)).alias("rows"))
    per_query = Window.partitionBy("query")
    return counts.select("query", "label_predicted", "rows",
                         (F.col("rows") / F.sum("rows").over(per_query)).alias("share"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per polarity in the training and evaluation posts, stacked."""
    train = posts(spark, tables_dir).select("polarity", F.lit(1).alias("_train"))
    test = posts(spark, tables_dir, "eval_posts").select("polarity", F.lit(0).alias("_train"))
    stacked = train.unionByName(test)
    out = stacked.groupBy("polarity").agg(
        F.count_if(F.col("_train") == 1).alias("train_rows"),
        F.count_if(F.col("_train") == 0).alias("test_rows"))
    return out.withColumn("total", F.col("train_rows") + F.col("test_rows"))


def majority_vote(forest, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Adds the class most trees predict (ties to the smaller class index).

    A ``Forest`` finds the leaves of all its trees in one pass. Each tree of an
    MLlib forest predicts in its own JVM projection (no probabilities kept); the
    votes are counted per class with array functions, all map-side.
    """
    if isinstance(forest, Forest):
        return df.withColumn(out, forest.vote("features"))
    n_classes = forest.numClasses
    voted = df
    names = []
    for i, tree in enumerate(forest.trees):
        name = f"_vote{i}"
        tree.setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
        voted = tree.transform(voted)
        names.append(name)
    votes = F.array(*[F.col(n) for n in names])

    def votes_for(c: int):
        return F.size(F.filter(votes, lambda v: v == F.lit(float(c))))

    counts = F.array(*[votes_for(c) for c in range(n_classes)])
    winner = (F.array_position(counts, F.array_max(counts)) - 1).cast("double")
    return voted.withColumn(out, winner).drop(*names)


def random_forest_accuracy(posts_df: DataFrame, trees: int = 200, max_depth: int = 30,
                           seed: int = 0, test_fraction: float = 0.2,
                           model_path: str | None = None) -> DataFrame:
    """Random forest on TF-IDF features fitted on the training part of a
    random split; held-out ``total, correct, accuracy`` by majority vote of
    the trees. Labels are indexed as classes (most frequent first); a test
    label unseen in training counts as wrong. ``model_path``, when given, gets
    the vocabulary and idf under ``features`` and the trees under ``forest``."""
    split = sampling.split_random(posts_df, test_fraction, seed)
    tokens = feat.tfidf_terms(feat.with_tokens(split)).select("polarity", "is_test", "terms")
    train = tokens.where(~F.col("is_test")).persist()
    classes = [c for c, _ in class_order(train, "polarity")]
    idf, _ = feat.tfidf_vocabulary(train, "terms", TFIDF_TERMS)
    vectorizer = feat.tfidf_vectorizer(idf)

    def features(part: DataFrame) -> DataFrame:
        labelled = part.withColumn("label", _label_index_column(classes))
        return vectorizer.transform(labelled).select("label", "features")

    forest = fit_forest(features(train), max(1, len(idf)), len(classes), trees, max_depth, seed)
    train.unpersist()
    if model_path:
        vectorizer.write().overwrite().save(f"{model_path}/features")
        forest.save(posts_df.sparkSession, f"{model_path}/forest")
    predicted = majority_vote(forest, features(tokens.where("is_test")))
    return metrics.accuracy(predicted, "label", "prediction")


def random_forest_sentiment(spark: SparkSession, tables_dir: str, trees: int = 200,
                            max_depth: int = 30, seed: int = 0,
                            test_fraction: float = 0.2) -> DataFrame:
    """Random forest on TF-IDF features of the labelled posts (80/20 split);
    the forest is saved with its vocabulary and idf."""
    ensure_checkpoint_dir(spark)
    return random_forest_accuracy(posts(spark, tables_dir), trees, max_depth, seed, test_fraction,
                                  f"{run_dir(spark, 'random-forest')}/model")


def fit_presence_model(spark: SparkSession, tables_dir: str, sample_size: int | None = None,
                       test_fraction: float = 0.5, seed: str = "0") -> str:
    """Exact sample and split, Bernoulli NB on word presence over the training
    vocabulary (tokens keep the case of fused placeholders).

    Writes the model, and for the test part the predictions, confusion matrix,
    report and accuracy; returns the folder with all of them.
    """
    ties = [F.col("polarity").asc_nulls_first(), F.col("tweet").asc_nulls_first()]
    rows = posts(spark, tables_dir)
    if sample_size is not None:
        rows = sampling.sample_exact(rows, sample_size, "tweet_id", seed, ties).drop("rank")
    split = sampling.split_exact(rows, test_fraction, "tweet_id", seed, ties)
    tokens = feat.with_tokens(split, lower_result=False)
    root = run_dir(spark, "presence-model")
    bayes.save_model(bayes.fit_bernoulli(tokens.where(~F.col("is_test"))), f"{root}/model")
    model = bayes.load_model(spark, f"{root}/model")
    scored = bayes.score(model, tokens.where(F.col("is_test")), "presence", "tokens", ["tweet_id", "polarity"])
    bayes.with_posterior(scored, model.classes, None).select("tweet_id", "polarity", "predicted") \
        .write.parquet(f"{root}/test_predictions")
    stored = spark.read.parquet(f"{root}/test_predictions")
    cm = metrics.confusion_matrix(stored, "polarity", "predicted")
    cm.write.json(f"{root}/confusion_matrix")
    metrics.classification_report(cm).write.json(f"{root}/classification_report")
    metrics.accuracy(stored, "polarity", "predicted").write.json(f"{root}/accuracy")
    return root


def train_presence_model(spark: SparkSession, tables_dir: str, sample_size: int | None = None,
                         test_fraction: float = 0.5, seed: str = "0") -> DataFrame:
    """Trains and saves the word-presence model; returns its accuracy on the test part."""
    root = fit_presence_model(spark, tables_dir, sample_size, test_fraction, seed)
    return spark.read.schema("total long, correct long, accuracy double").json(f"{root}/accuracy")


def saved_presence_model_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                threshold: float = THRESHOLD) -> DataFrame:
    """The evaluation posts scored by the word-presence model saved at ``model_path``.

    Without a path the model is trained and saved first. Absent words count as
    evidence; below ``threshold`` the prediction is neutral.
    """
    path = model_path or f"{fit_presence_model(spark, tables_dir)}/model"
    model = bayes.load_model(spark, path)
    kept = ["tweet_id", "label", "created_at", "query", "screen_name", "tweet"]
    scored = bayes.score(model, _eval_rows(spark, tables_dir, lower_result=False), "presence", "tokens", kept)
    return bayes.with_posterior(scored, model.classes, threshold).select(
        "tweet_id", "label", F.col("created_at").alias("date"), "query", F.col("screen_name").alias("user"),
        "tweet", "label_predicted", "probability")
