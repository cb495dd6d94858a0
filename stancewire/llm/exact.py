"""Exact deduplication of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SALTS = 32
CONTENT = ["text_sha256", "text_xxhash", "text_length"]


def normalised_text(text: str | Column = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def content_key(text: Column) -> list[Column]:
    """Columns that name a content: SHA-256, an independent 64-bit hash and the length."""
    return [F.sha2(text.cast("binary"), 256).alias(CONTENT[0]), F.xxhash64(text).alias(CONTENT[1]),
            F.octet_length(text).cast("long").alias(CONTENT[2])]


def content_groups(docs: DataFrame) -> DataFrame:
    """One row per different text: its key columns, ``keep_id`` and ``group_size``.

    Equal texts meet in three steps, and each compares the full content and not only its
    digest: within a task, within one of ``SALTS`` shares of a digest's group, and over the
    shares. A text that fills a third of the table thus sends one row per task, spread over
    many reducers, and at most ``SALTS`` rows to the last one.
    """
    rows = docs.select(F.col("doc_id").alias("doc_id"), normalised_text().alias("content"))
    rows = rows.select("doc_id", "content", *content_key(F.col("content")))
    salted = (rows.groupBy(*CONTENT, "content", (F.spark_partition_id() % SALTS).alias("salt"))
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy(*CONTENT, "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("content"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays. Null ids count as the
    largest: such a row stays only where its group has no other, and ``keep_id`` is then null. Of rows equal in text
    and ``doc_id`` one stays. An empty table gives an empty result; other columns are
    ignored.
    """
    rows = docs.select("doc_id", *content_key(normalised_text()))
    # repeated ids are counted, not lined up in a window: a copy's number is all that tells them apart
    counted = rows.groupBy("doc_id", *CONTENT).agg(F.count(F.lit(1)).alias("copies"))
    placed = counted.join(content_groups(docs), CONTENT)
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return (placed.select("doc_id", "keep_id", "group_size", "text_sha256", copy)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns (see ``exact_duplicates``)."""
    own = [f"own_{name}" for name in (*CONTENT, "id")]  # the row itself lies in a struct, where its names clash with none
    # in a struct, null ids are equal: the join and the last step then share one shuffle of the texts
    keyed = docs.select(F.struct("*").alias("row"), *[c.alias(n) for c, n in zip(content_key(normalised_text()), own)],
                        F.struct(F.col("doc_id").alias("id")).alias(own[-1]))
    winners = content_groups(docs).select(*[F.col(c).alias(f"keep_{c}") for c in CONTENT],
                                          F.struct(F.col("keep_id").alias("id")).alias("keep_id"))
    same = [keyed[o] == winners[w] for o, w in zip(own, winners.columns)]
    kept = keyed.join(winners, same, "left_semi")
    return kept.dropDuplicates(own).select("row.*")
