"""Which terms mark a class of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import LABELS
from ..sources.storage import stored


def marking_terms(texts: DataFrame, terms: str, label: str = "label", labels=LABELS) -> DataFrame:
    """``label, term, texts, others, share, lift`` for every term that occurs in a label's texts.

    ``terms`` is an array column; a term counts once per text. ``others`` are the texts of
    other labels, or of none, that have the term. ``share`` is the part of the
    label's texts that have the term, ``lift`` that share over the term's share of all texts.
    Texts and terms are counted in one pass: every text also has a null term.
    """
    each = F.explode(F.concat(F.array_distinct(terms), F.array(F.lit(None).cast("string")))).alias("term")
    counts = stored(texts.select(label, each).groupBy("term").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col(label) == name).alias(f"n{i}") for i, name in enumerate(labels)]), "terms")
    total = counts.where("term is null").first()
    if total is None:
        total = {"all": 0} | {f"n{i}": 0 for i in range(len(labels))}
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("label"), F.col(f"n{i}").alias("texts"), F.lit(total[f"n{i}"]).alias("of"))
                              for i, name in enumerate(labels)]))
    found = counts.where("term is not null").select("term", "all", rows).where("texts > 0").withColumn("share", F.col("texts") / F.col("of"))
    return found.select("label", "term", "texts", (F.col("all") - F.col("texts")).alias("others"), "share",
                        (F.col("share") / (F.col("all") / F.lit(total["all"]))).alias("lift"))
