"""Trainable stance classifier.

``train_classifier`` fits a Spark ML pipeline (tokens, stop words, hashed term frequencies,
IDF, multinomial logistic regression) on the executors; ``MLlibScorer`` labels rows with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame, functions as F

from ..config import LABELS, TOKEN_PATTERN

# Fields the classifier reads, each with its own feature namespace.
TEXT_FIELDS = ("title", "post", "comment")


def normalise_stance(col):
    """Stance label trimmed and lower-cased; null unless it is one of the known labels."""
    s = F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
    return F.when(s.isin(list(LABELS)), s)


def label_index(col, labels=LABELS):
    """0-based index of a label name (null when unknown), as a double for Spark ML."""
    return (F.array_position(F.array(*[F.lit(x) for x in labels]), col) - 1).cast("double")


def _features_text(df: DataFrame) -> DataFrame:
    """One text column where every word carries its field, e.g. ``comment_ceasefire``.

    The classifier then tells a word in the comment from the same word in the thread title.
    """
    parts = []
    for field in TEXT_FIELDS:
        words = F.regexp_extract_all(F.lower(F.coalesce(F.col(field), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
        prefix = F.lit(field + "_")
        parts.append(F.transform(words, lambda w: F.concat(prefix, w)))
    return df.withColumn("_features_text", F.array_join(F.concat(*parts), " "))


def train_classifier(examples: DataFrame, label_col: str = "stance",
                     num_features: int = 1 << 16, reg_param: float = 1.0,
                     max_iter: int = 20) -> PipelineModel:
    """Fit a three-class stance classifier on ``title, post, comment`` and a label column.

    Rows whose normalised label is unknown are dropped; repeats are kept. The pipeline is
    hashed term frequencies with IDF weights into a strongly regularised multinomial
    logistic regression; every stage is deterministic, so the same data gives the same
    model.
    """
    data = _features_text(examples.withColumn("_stance", normalise_stance(F.col(label_col)))
                          .where(F.col("_stance").isNotNull())
                          .withColumn("label", label_index(F.col("_stance"))))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_features_text", outputCol="_words", pattern=r"\S+", gaps=False,
                       toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           family="multinomial", regParam=reg_param, elasticNetParam=0.0,
                           maxIter=max_iter),
    ])
    return pipeline.fit(data)


class MLlibScorer:
    """Labels rows holding ``title, post, comment`` with a fitted classifier pipeline."""

    def __init__(self, model: PipelineModel, labels=LABELS):
        self.model = model
        self.labels = labels

    def logits(self, df: DataFrame) -> DataFrame:
        """Add ``logits``: the model's raw class scores, in label order."""
        from pyspark.ml.functions import vector_to_array

        scored = self.model.transform(_features_text(df))
        return scored.withColumn("logits", vector_to_array(F.col("_raw"))).drop(
            "_features_text", "_words", "_tf", "_features", "_raw", "_probability", "_prediction")

    def predict(self, df: DataFrame, output: str = "label") -> DataFrame:
        scored = self.model.transform(_features_text(df))
        label = F.element_at(F.array(*[F.lit(x) for x in self.labels]),
                             F.col("_prediction").cast("int") + 1)
        return scored.withColumn(output, label).drop(
            "_features_text", "_words", "_tf", "_features", "_raw", "_probability", "_prediction")

    def label(self, df: DataFrame) -> DataFrame:
        return self.predict(df)


def load_scorer(path: str) -> MLlibScorer:
    return MLlibScorer(PipelineModel.load(path))
