"""Classifier evaluation: confusion matrix, per-class report, model agreement.

Each model's counts come from one grouped pass with conditional sums, so the work is a
partial aggregate per input split and a shuffle of a few numbers per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import LABELS


def used_rows(df: DataFrame, truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    return df.where(F.col(truth).isNotNull() & F.col(predicted).isNotNull())


def _cell_counts(df: DataFrame, group: str, truth: str, predicted: str, labels) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("used")]
    for i, t in enumerate(labels):
        for j, p in enumerate(labels):
            aggs.append(F.count(F.when((F.col(truth) == t) & (F.col(predicted) == p), 1)).alias(f"n_{i}_{j}"))
    for i, t in enumerate(labels):
        aggs.append(F.count(F.when(F.col(truth) == t, 1)).alias(f"true_{i}"))
        aggs.append(F.count(F.when(F.col(predicted) == t, 1)).alias(f"pred_{i}"))
    return used_rows(df, truth, predicted).groupBy(group).agg(*aggs)


def confusion_matrix(df: DataFrame, group: str = "model_name", truth: str = "truth",
                     predicted: str = "predicted", labels=LABELS) -> DataFrame:
    """``group, truth, predicted, n`` for every label pair of every group with used rows."""
    counts = _cell_counts(df, group, truth, predicted, labels)
    cells = F.array(*[F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"),
                               F.col(f"n_{i}_{j}").alias("n"))
                      for i, t in enumerate(labels) for j, p in enumerate(labels)])
    return counts.select(group, F.inline(cells)).select(group, "truth", "predicted",
                                                         F.col("n").cast("bigint").alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, group: str = "model_name", truth: str = "truth",
                          predicted: str = "predicted", labels=LABELS) -> DataFrame:
    """Precision, recall, F1 and support per label, then accuracy, macro and weighted rows.

    Undefined ratios are 0. The accuracy row carries accuracy in ``f1`` and no precision or
    recall; the average rows have the number of used rows as support.
    """
    counts = _cell_counts(df, group, truth, predicted, labels)
    n = len(labels)
    prec = [_ratio(F.col(f"n_{i}_{i}"), F.col(f"pred_{i}")) for i in range(n)]
    rec = [_ratio(F.col(f"n_{i}_{i}"), F.col(f"true_{i}")) for i in range(n)]
    f1 = [_ratio(2 * p * r, p + r) for p, r in zip(prec, rec)]
    support = [F.col(f"true_{i}") for i in range(n)]
    total_support = sum(support[1:], support[0])
    correct = sum([F.col(f"n_{i}_{i}") for i in range(1, n)], F.col("n_0_0"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def mean(xs):
        return sum(xs[1:], xs[0]) / F.lit(float(n))

    def weighted(xs):
        return _ratio(sum([x * s for x, s in zip(xs[1:], support[1:])], xs[0] * support[0]), total_support)

    rows = [row(labels[i], prec[i], rec[i], f1[i], support[i]) for i in range(n)]
    rows.append(row("accuracy", F.lit(None), F.lit(None), _ratio(correct, F.col("used")), F.col("used")))
    rows.append(row("macro avg", mean(prec), mean(rec), mean(f1), F.col("used")))
    rows.append(row("weighted avg", weighted(prec), weighted(rec), weighted(f1), F.col("used")))
    return counts.select(group, F.inline(F.array(*rows)))


def model_disagreement(predictions: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """``label_a, label_b, comments``: comments labelled one way by A and another by B."""
    def side(model, name):
        return (predictions.where((F.col("model_name") == model) & F.col("predicted").isNotNull())
                .select("comment_id", F.col("predicted").alias(name)).distinct())

    pairs = side(model_a, "label_a").join(side(model_b, "label_b"), "comment_id")
    return pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("comments"))


def adjust_counts(labelled: DataFrame, matrix: DataFrame, group: str, labels=LABELS) -> DataFrame:
    """``group, label, comments, adjusted`` for each label of every group of labelled rows.

    ``matrix`` holds ``truth, predicted, n`` of the model that gave the labels. Of the rows
    labelled ``p``, each label gets the part that it has of the truths found under ``p``; all
    stay with ``p`` when none was found.
    """
    found = matrix.groupBy(F.col("predicted").alias("given")).agg(
        F.sum("n").alias("of"), *[F.sum(F.when(F.col("truth") == name, F.col("n"))).alias(f"t{i}") for i, name in enumerate(labels)])
    counts = labelled.groupBy(group).agg(*[F.count_if(F.col("label") == name).alias(f"n{i}") for i, name in enumerate(labels)])
    given = counts.select(group, F.inline(F.array(*[
        F.struct(F.lit(name).alias("given"), F.col(f"n{i}").alias("rows")) for i, name in enumerate(labels)]))).join(found, "given", "left")

    def share(i: int, name: str):
        own = F.when(F.col("given") == name, 1.0).otherwise(0.0)
        return F.when(F.col("of") > 0, F.col(f"t{i}") / F.col("of")).otherwise(own)

    parts = given.select(group, F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), F.when(F.col("given") == name, F.col("rows")).otherwise(0).alias("own"),
                 (F.col("rows") * share(i, name)).alias("part")) for i, name in enumerate(labels)])))
    return parts.groupBy(group, "label").agg(F.sum("own").alias("comments"), F.sum("part").alias("adjusted"))
