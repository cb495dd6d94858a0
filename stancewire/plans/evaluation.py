"""Jobs over stored model outputs: labels by arg-max, confusion matrix, report, agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import LABELS
from ..functions.labels import decode_logits as decode_logits_expr, margin
from ..operators import evaluate, records
from ..operators.classify import build_context
from ..functions.time import hour_start
from ..sources.tables import read_table
from .topic import first_copies, topic_records, valid_messages

DEFAULT_MODEL_A = "stance-base-v1"
DEFAULT_MODEL_B = "stance-base-v2"


def predictions(spark: SparkSession, root: str) -> DataFrame:
    scored = read_table(spark, root, "scored_comments")
    return scored.withColumn("predicted", decode_logits_expr(F.col("logits")))


def decode_logits(spark: SparkSession, root: str) -> DataFrame:
    """Label of every stored model output by the arg-max of its three logits."""
    return predictions(spark, root).select("score_id", "comment_id", "model_name", "predicted")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Annotated truth against predicted label per model, all nine cells."""
    return evaluate.confusion_matrix(predictions(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model: precision, recall, F1 and support per label, accuracy and averages."""
    return evaluate.classification_report(predictions(spark, root))


def model_disagreement(spark: SparkSession, root: str, model_a: str = DEFAULT_MODEL_A,
                       model_b: str = DEFAULT_MODEL_B) -> DataFrame:
    """How the labels of two model versions pair up on the comments both scored."""
    return evaluate.model_disagreement(predictions(spark, root), model_a, model_b)


def model_switch_impact(spark: SparkSession, root: str, model_a: str = DEFAULT_MODEL_A,
                        model_b: str = DEFAULT_MODEL_B) -> DataFrame:
    """How the hourly counts would change if the live job used model B instead of A.

    Compares the latest stored label of each model for every message, at its first copy in
    the topic; only messages that both models have labelled count.
    """
    scored = predictions(spark, root).where(F.col("model_name").isin(model_a, model_b))
    labels = scored.groupBy(F.col("comment_id").alias("id")).agg(*[
        F.max_by(F.struct("predicted"), F.when(F.col("model_name") == model, F.struct("scored_at", "score_id"))).alias(name)
        for name, model in (("a", model_a), ("b", model_b))])
    both = labels.select("id", F.col("a.predicted").alias("a"), F.col("b.predicted").alias("b")).dropna()
    messages = first_copies(valid_messages(spark, root).select("id", "timestamp", "subreddit", "log_time", "partition", "offset"))
    sides = F.inline(F.array(F.struct(F.col("a").alias("label"), F.lit(1).alias("a1"), F.lit(0).alias("b1")),
                             F.struct(F.col("b").alias("label"), F.lit(0).alias("a1"), F.lit(1).alias("b1"))))
    counted = messages.join(both, "id").select(hour_start(F.col("timestamp")).alias("date"), "subreddit", sides).groupBy(
        "date", "subreddit", "label").agg(F.sum("a1").alias("comments_a"), F.sum("b1").alias("comments_b"))
    return counted.withColumn("change", F.col("comments_b") - F.col("comments_a"))


def _latest_output(model: str, *columns: str):
    """The model's latest stored output, as an aggregate over the outputs for a comment."""
    return F.max_by(F.struct(*columns), F.when(F.col("model_name") == model, F.struct("scored_at", "score_id")))


def adjusted_stance_counts(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_A) -> DataFrame:
    """Comments per community and stance as the model labels them, and corrected for its errors.

    The annotated comments tell how often each label of the model is really which stance; the
    comments with that label are shared out alike. Labels without annotated comments stay.
    """
    scored = predictions(spark, root).where(F.col("model_name") == model_name)
    labels = scored.groupBy(F.col("comment_id").alias("id")).agg(_latest_output(model_name, "predicted").alias("last"))
    messages = first_copies(valid_messages(spark, root).select("id", "subreddit", "log_time", "partition", "offset"))
    labelled = messages.join(labels.select("id", F.col("last.predicted").alias("label")).where("label is not null"), "id")
    return evaluate.adjust_counts(labelled, evaluate.confusion_matrix(scored), "subreddit", LABELS)


def annotation_queue(spark: SparkSession, root: str, model_name: str = DEFAULT_MODEL_A, k: int = 500) -> DataFrame:
    """The ``k`` comments without an annotation that the model is least sure about, with their text.

    They are chosen by id and margin; then only their records of the topic are read in full.
    """
    outputs = read_table(spark, root, "scored_comments").groupBy(F.col("comment_id").alias("id")).agg(
        _latest_output(model_name, "logits").alias("last"), F.count("truth").alias("annotations"))
    unsure = outputs.where("annotations = 0").select("id", margin(F.col("last.logits")).alias("margin")).where("margin is not null")
    messages = first_copies(valid_messages(spark, root).select("id", "log_time", "partition", "offset"))
    first = messages.join(unsure, "id").orderBy("margin", "id").limit(k)
    chosen = first.select("partition", "offset", "margin", F.row_number().over(Window.orderBy("margin", "id")).alias("rank"))
    texts, _ = records.split_message_rejects(topic_records(spark, root).join(chosen.select("partition", "offset"), ["partition", "offset"], "left_semi"))
    return build_context(texts).join(chosen, ["partition", "offset"]).select(
        "rank", F.col("id").alias("comment_id"), "title", "post", "comment", "margin")
