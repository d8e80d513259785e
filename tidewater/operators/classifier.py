"""The main sentiment classifier: cleansing, hashed term counts and
multinomial naive Bayes in one saved ``PipelineModel``.

Hashing keeps the model a fixed size (2^18 buckets per class, about 4 MB for
two classes) however large the training data, so scoring is a map-only
``transform`` with no join, in batch and in streams alike. The saved model
holds the cleansing step, the hashing, the classifier and the label mapping,
so training and scoring cannot tokenise differently.
"""

from __future__ import annotations

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import default_stop_words, with_cleansed_tokens
from tidewater.operators.features import HASH_BUCKETS

NEUTRAL = 2
INTERNAL_COLUMNS = ["tokens", "features", "rawPrediction", "probability_vector",
                    "prediction", "predicted_polarity"]


class PostCleanser(Transformer, HasInputCol, HasOutputCol,
                   DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: text column -> cleansed token array (see ``functions.text``)."""

    stopWords = Param(Params._dummy(), "stopWords", "words to drop",
                      typeConverter=TypeConverters.toListString)
    lowerResult = Param(Params._dummy(), "lowerResult", "lower-case the tokens at the end",
                        typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str = "tweet", outputCol: str = "tokens",
                 stopWords: list[str] | None = None, lowerResult: bool = True):
        super().__init__()
        self._setDefault(inputCol="tweet", outputCol="tokens", lowerResult=True)
        kwargs = self._input_kwargs
        if kwargs.get("stopWords") is None:
            kwargs["stopWords"] = default_stop_words()
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_cleansed_tokens(dataset, self.getInputCol(), self.getOutputCol(),
                                    self.getOrDefault(self.stopWords),
                                    self.getOrDefault(self.lowerResult))


def fit_sentiment_model(train: DataFrame, text_col: str = "tweet", label_col: str = "polarity",
                        num_features: int = HASH_BUCKETS, smoothing: float = 1.0) -> PipelineModel:
    """Fits cleansing -> HashingTF -> NaiveBayes on ``train``.

    Labels are indexed most frequent first (ties by label text) on the
    training rows only, and the mapping back to polarity values is saved in
    the model as an ``IndexToString`` stage.
    """
    cleanser = PostCleanser(inputCol=text_col, outputCol="tokens")
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    # The label index needs only the label column, so it is fitted on the raw
    # rows (Catalyst prunes the text away). The featurized rows are kept for
    # the passes of the classifier fit, so the text is cleansed once.
    indexer = StringIndexer(inputCol=label_col, outputCol="label_index",
                            stringOrderType="frequencyDesc").fit(train)
    featurized = indexer.transform(hashing.transform(cleanser.transform(train))).select(
        "features", "label_index").persist(StorageLevel.MEMORY_AND_DISK)
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing,
                       modelType="multinomial", probabilityCol="probability_vector").fit(featurized)
    featurized.unpersist()
    decode = IndexToString(inputCol="prediction", outputCol="predicted_polarity",
                           labels=list(indexer.labels))
    return PipelineModel(stages=[cleanser, hashing, bayes, decode])


def model_labels(model: PipelineModel) -> list[int]:
    """The polarity values in class-index order."""
    return [int(x) for x in model.stages[-1].getLabels()]


def score_posts(model: PipelineModel, posts: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Adds ``probability`` (of the most likely class), ``predicted`` (its
    polarity) and ``label_predicted`` (``2`` when probability < threshold).

    A probability equal to the threshold keeps the class.
    """
    scored = model.transform(posts)
    probability = F.array_max(vector_to_array("probability_vector"))
    predicted = F.col("predicted_polarity").cast("int")
    return (scored.withColumn("probability", probability)
            .withColumn("predicted", predicted)
            .withColumn("label_predicted",
                        F.when(F.col("probability") < F.lit(threshold), F.lit(NEUTRAL))
                        .otherwise(predicted))
            .drop(*INTERNAL_COLUMNS))


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the whole pipeline, overwriting an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Loads a saved sentiment pipeline."""
    return PipelineModel.load(path)
