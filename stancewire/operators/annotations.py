"""Merging annotations of the same text."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, functions as F

from ..config import LABELS
from .models import normalise_stance


def agree(annotations: DataFrame, text=("title", "post", "comment"), labels=LABELS) -> DataFrame:
    """One row per different text: ``example_id``, the text, ``stance``, ``votes``, ``agreement``.

    Every annotation with a known label is a vote. The label with most votes is the stance;
    it is null when labels tie for the most or nobody voted. ``agreement`` is that label's part
    of the votes. ``example_id`` is the least of the text's annotations.
    """
    votes = [F.col(f"n{i}") for i in range(len(labels))]
    stance = normalise_stance(F.col("stance"))
    counts = annotations.groupBy(*text).agg(
        F.min("example_id").alias("example_id"), *[F.count_if(stance == name).alias(f"n{i}") for i, name in enumerate(labels)])
    most, total = F.greatest(*votes), reduce(add, votes)
    leading = F.filter(F.array(*[F.when(n == most, F.lit(name)) for n, name in zip(votes, labels)]), lambda name: name.isNotNull())
    return counts.select("example_id", *text, F.when(F.size(leading) == 1, F.get(leading, 0)).alias("stance"),
                         total.alias("votes"), F.try_divide(most.cast("double"), total.cast("double")).alias("agreement"))
