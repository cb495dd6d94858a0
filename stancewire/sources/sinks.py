"""Idempotent sinks: message publishing and keyed upserts, per micro-batch.

A micro-batch may run again after a failure with the same batch id and the same rows, so
every sink here writes a batch under its id and treats a second write of that id as a
no-op. Readers of an upsert folder take, per key, the row of the greatest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.aggregate import KEY, merge_count_batches
from .schemas import HOURLY_COUNTS
from .storage import BatchLog, write_once


def to_json_messages(df: DataFrame) -> DataFrame:
    """``value``: each row as one JSON object; null fields are written as JSON null."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(df: DataFrame, kind: str, target: str, fmt: str = "text",
                     options: dict | None = None) -> None:
    """Publish a batch of shaped messages of one kind (``comments`` or ``posts``).

    Each message becomes one JSON object with nulls kept, sent without a message key: to
    the kind's topic (``fmt="kafka"``, topic from ``options`` or the kind) or as JSON lines
    under ``target/kind``, which a rerun leaves as it is.
    """
    payload = to_json_messages(df)
    if fmt == "kafka":
        opts = dict(options or {})
        opts.setdefault("topic", kind)
        payload.write.format("kafka").options(**opts).save()
        return
    write_once(payload, f"{target.rstrip('/')}/{kind}", "text")


def publish_batch(messages: DataFrame, target: str, batch_id: int, fmt: str = "text",
                  options: dict | None = None) -> bool:
    """Publish one micro-batch of messages exactly once.

    ``fmt="kafka"`` sends the ``value`` column without a message key to the topic given in
    ``options``. For files, the batch is written to a staging folder and renamed into
    ``target/batch_id=N`` in one step; a batch id already present is skipped, so a file
    stream reading ``target`` sees every message once. Returns whether anything was written.
    """
    payload = to_json_messages(messages)
    if fmt == "kafka":
        payload.write.format("kafka").options(**(options or {})).save()
        return True
    final = f"{target.rstrip('/')}/batch_id={batch_id}"
    return write_once(payload if fmt == "text" else messages, final, fmt)


def upsert_log(spark: SparkSession, target: str) -> BatchLog:
    """The batches behind an upsert folder; folding keeps the latest row of each key."""
    return BatchLog(spark, target, HOURLY_COUNTS, shrink=merge_count_batches)


def upsert_counts(batch: DataFrame, batch_id: int, target: str, fmt: str = "parquet",
                  options: dict | None = None) -> None:
    """Write one micro-batch of running totals keyed by ``(date, subreddit, label)``.

    Parquet: the batch is added to the folder's log once, however often it is retried, and
    old batches are folded into one row per key. Cassandra: rows are appended to a table
    whose primary key is the key, i.e. upserted.
    """
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in HOURLY_COUNTS.fields])
    if fmt == "cassandra":
        rows.write.format("org.apache.spark.sql.cassandra").options(**(options or {})).mode("append").save()
        return
    upsert_log(batch.sparkSession, target).append(rows, batch_id)


def read_upserts(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table behind an upsert folder: per key, the row of its latest batch."""
    return merge_count_batches(upsert_log(spark, target).read()).select(*KEY, "comments_count", "total_ups")


def write_keyed_table(df: DataFrame, path: str, partition_by_day: bool = True) -> None:
    """Write an hourly or daily keyed table, partitioned by UTC day for pruning."""
    time_col = "date" if "date" in df.columns else "day"
    out = df.withColumn("day_partition", F.date_format(F.col(time_col), "yyyy-MM-dd")) if partition_by_day else df
    writer = out.write.mode("overwrite")
    if partition_by_day:
        writer = writer.partitionBy("day_partition")
    writer.parquet(path)
