"""Trained classifier quality and determinism; word-piece encoding and truncation."""

from __future__ import annotations

from pyspark.sql import functions as F

from stancewire.config import LABELS
from stancewire.operators import models
from stancewire.plans import models as model_jobs
from stancewire.plans import topic


def test_held_out_accuracy_and_determinism(spark):
    from .conftest import scale_dir

    root = scale_dir("sf0.1")
    first = model_jobs.train_stance_model(spark, root)
    rows = first.collect()
    assert len(rows) >= 200
    assert {r.predicted for r in rows} <= set(LABELS)
    accuracy = sum(r.truth == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.60
    from stancewire.sources.tables import read_table

    examples = read_table(spark, root, "stance_examples")
    train = examples.where(F.col("example_id") % 5 != 0)
    held = examples.where(F.col("example_id") % 5 == 0)
    fits = [models.MLlibScorer(models.train_classifier(train)).predict(held, "p") for _ in range(2)]
    first_fit, second_fit = ({r.example_id: r.p for r in f.collect()} for f in fits)
    assert first_fit == second_fit
    normalised = {r.example_id for r in rows}
    assert {k: v for k, v in first_fit.items() if k in normalised} == {r.example_id: r.predicted for r in rows}


def test_report_support_is_fixed_by_data(spark, medium):
    report = {r.row: r for r in model_jobs.evaluate_trained_model(spark, medium).collect()}
    held = model_jobs.train_stance_model(spark, medium).groupBy("truth").count().collect()
    for r in held:
        assert report[r.truth].support == r["count"]
    assert report["accuracy"].support == sum(r["count"] for r in held)


def test_trained_counts_keep_backfill_totals(spark, medium):
    trained = model_jobs.stance_counts_with_trained_model(spark, medium)
    backfill = topic.stance_counts_backfill(spark, medium)
    def totals(df):
        return {(r.date, r.subreddit): (r.c, r.u) for r in df.groupBy("date", "subreddit").agg(
            F.sum("comments_count").alias("c"), F.sum("total_ups").alias("u")).collect()}
    assert totals(trained) == totals(backfill)
    assert {r.label for r in trained.select("label").distinct().collect()} <= set(LABELS)


def test_saved_model_and_metrics(spark, small, scratch):
    import os

    from stancewire.sources.tables import read_table

    path = os.path.join(scratch, "model")
    held = model_jobs.train_stance_model(spark, small, model_path=path)
    examples = read_table(spark, small, "stance_examples")
    rows = held.join(examples, "example_id")
    again = models.load_scorer(path).predict(rows, "again")
    assert again.where("again != predicted").count() == 0
    metrics = spark.read.parquet(path + "_metrics")
    assert {r.row for r in metrics.collect()} >= {"accuracy", "macro avg", "weighted avg"}
