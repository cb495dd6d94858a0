"""Model jobs: merge annotations, train and evaluate the stance classifier, and label the topic
with it or with an exported transformer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from ..config import MAX_PROMPT_TOKENS
from ..operators import evaluate, models, transformer
from ..operators.annotations import agree
from ..operators.aggregate import hourly_stance_counts
from ..operators.classify import build_context, build_prompt
from ..session import scratch_path
from ..sources.storage import stored, write_once
from ..sources.tables import read_table
from .topic import valid_messages

HELD_OUT_MODULUS = 5


def _split_examples(spark: SparkSession, root: str):
    examples = read_table(spark, root, "stance_examples")
    held = F.col("example_id") % HELD_OUT_MODULUS == 0
    return examples.where(~held), examples.where(held)


def consolidate_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per annotated text with the stance most annotations give it.

    Texts with a stance are written to ``out/training``, those without one to ``out/review``
    (default: a new folder under the shared checkpoint folder). A rerun leaves them as they are.
    """
    out = out or scratch_path(spark, "annotations")
    texts = stored(agree(read_table(spark, root, "stance_examples")), "annotated-texts")
    write_once(texts.where("stance is not null"), f"{out}/training")
    write_once(texts.where("stance is null"), f"{out}/review")
    return spark.read.schema(texts.schema).parquet(f"{out}/training", f"{out}/review")


def fit_stance_model(spark: SparkSession, root: str, model_path: str | None = None):
    """Fit the classifier on the training part of the annotated examples; save it if asked.

    Pass the result to the jobs that score with it to avoid fitting again.
    """
    train, _ = _split_examples(spark, root)
    model = models.train_classifier(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def train_stance_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out examples (example_id divisible by 5) with normalised truth and prediction.

    With ``model_path`` the fitted pipeline is saved there and the held-out report is
    written beside it (``<model_path>_metrics``).
    """
    model = fit_stance_model(spark, root, model_path)
    _, held = _split_examples(spark, root)
    held = held.withColumn("truth", models.normalise_stance(F.col("stance"))).where(F.col("truth").isNotNull())
    predicted = models.MLlibScorer(model).predict(held, "predicted").select("example_id", "truth", "predicted")
    if model_path:
        report = evaluate.classification_report(predicted.withColumn("model_name", F.lit("trained")))
        report.write.mode("overwrite").parquet(f"{model_path.rstrip('/')}_metrics")
    return predicted


def evaluate_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out report of the trained classifier, in the layout of the model report."""
    rows = train_stance_model(spark, root).withColumn("model_name", F.lit("trained"))
    return evaluate.classification_report(rows)


def stance_counts_with_trained_model(spark: SparkSession, root: str, model=None) -> DataFrame:
    """Hourly counts per community and stance, labelled by a fitted ``model`` (default: fit one)."""
    scorer = models.MLlibScorer(model or fit_stance_model(spark, root))
    labelled = scorer.predict(build_context(valid_messages(spark, root)))
    return hourly_stance_counts(labelled)


# ---- labels from an exported transformer ------------------------------------------------------

def _prompts(spark: SparkSession, root: str) -> DataFrame:
    """Prompts of the valid messages, spread over all cores: scoring them outweighs the shuffle."""
    prompts = build_prompt(build_context(valid_messages(spark, root))).select("partition", "offset", "id", "prompt", "comment")
    return prompts.repartition(spark.sparkContext.defaultParallelism, "partition", "offset")


def exported_model(spark: SparkSession, root: str, name: str | None = None) -> Row:
    """One stored model: ``model_name``, ``model`` (an ONNX file) and ``vocabulary``; by default the last by name."""
    models_ = read_table(spark, root, "stance_models")
    found = (models_ if name is None else models_.where(F.col("model_name") == name)).orderBy(F.desc("model_name")).first()
    if found is None:
        raise ValueError(f"no stored model {name or ''}".rstrip())
    return found


def encode_prompts(spark: SparkSession, root: str, model_name: str | None = None,
                   max_length: int = MAX_PROMPT_TOKENS) -> DataFrame:
    """What a stored model reads of every valid message: word-piece ids and attention mask.

    ``n_tokens`` is the length of the whole prompt, ``truncated`` says that it was cut.
    """
    vocabulary = exported_model(spark, root, model_name).vocabulary
    return transformer.encode_texts(_prompts(spark, root).drop("comment"), "prompt", vocabulary, max_length).drop("prompt")


def truncated_prompts(spark: SparkSession, root: str, model_name: str | None = None,
                      max_length: int = MAX_PROMPT_TOKENS) -> DataFrame:
    """Messages whose prompt is longer than a stored model's window, and how much of the comment it keeps.

    The comment comes last and no word piece spans the space before it, so the pieces of the
    text before it tell where it starts.
    """
    vocabulary = exported_model(spark, root, model_name).vocabulary
    keys = ["partition", "offset", "id"]
    cut = transformer.encode_texts(_prompts(spark, root), "prompt", vocabulary, max_length).where("truncated").select(
        *keys, F.col("n_tokens").alias("prompt_tokens"), F.expr("left(prompt, length(prompt) - length(comment))").alias("before"))
    of_comment = F.col("prompt_tokens") - F.col("n_tokens")
    kept = F.least(F.greatest(F.lit(max_length) - F.col("n_tokens"), F.lit(0)), of_comment)
    return transformer.encode_texts(cut, "before", vocabulary, max_length).select(
        *keys, "prompt_tokens", of_comment.alias("comment_tokens"), kept.alias("comment_tokens_kept"))


def score_with_external_model(spark: SparkSession, root: str, model_name: str | None = None,
                              max_length: int = MAX_PROMPT_TOKENS) -> DataFrame:
    """Every valid message labelled by a stored transformer, with its logits and whether the prompt was cut."""
    model = exported_model(spark, root, model_name)
    scorer = transformer.TransformerScorer(model.model, model.vocabulary, max_length)
    return scorer.label(_prompts(spark, root)).select("partition", "offset", "id", "logits", "truncated", "label")
