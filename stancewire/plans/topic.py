"""Jobs over the comment topic: decoding, quarantine, context, labels and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.text import written_tokens
from ..functions.time import HOUR, event_time, floor_timestamp, single_precision
from ..operators import records
from ..operators.aggregate import hourly_stance_counts
from ..operators.approx import approx_distinct
from ..operators.classify import build_context, build_prompt, label_comments
from ..operators.lateness import mark_late
from ..operators.terms import marking_terms
from ..functions.time import hour_start
from ..sources.tables import read_table


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic; ``spark.sql.files.maxPartitionBytes`` sets how finely it is split."""
    return read_table(spark, root, "comment_messages")


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, valid comment messages with ``partition, offset, log_time``."""
    valid, _ = records.split_message_rejects(topic_records(spark, root))
    return valid


def decode_comment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record parsed against the comment-message schema, one row per record."""
    return records.decode_messages(topic_records(spark, root)).drop("_is_object")


def split_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid topic records with the first reason they fail."""
    _, rejects = records.split_message_rejects(topic_records(spark, root))
    return rejects


def build_comment_context(spark: SparkSession, root: str) -> DataFrame:
    """Title, post (thread text and parent reply) and comment of every valid message."""
    return build_context(valid_messages(spark, root)).select("partition", "offset", "title", "post", "comment")


def build_stance_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The classifier prompt of every valid message."""
    return build_prompt(build_context(valid_messages(spark, root))).select("partition", "offset", "prompt")


def label_messages(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Stance label of every valid message (lexicon by default)."""
    return label_comments(valid_messages(spark, root), scorer).select("partition", "offset", "id", "label")


def stance_counts_backfill(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Hourly comments and votes per community and stance over the whole topic (replays count)."""
    return hourly_stance_counts(label_comments(valid_messages(spark, root), scorer))


def stance_counts_float_time(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """The backfill with event times rounded through 32-bit floats, as the original job did."""
    valid = valid_messages(spark, root).withColumn("timestamp", single_precision(F.col("timestamp")))
    return hourly_stance_counts(label_comments(valid, scorer))


def first_copies(valid: DataFrame) -> DataFrame:
    """Per message id, the valid record first in log order (ties by partition, offset)."""
    order = F.struct("log_time", "partition", "offset")
    payload = [c for c in valid.columns if c != "id"]
    picked = valid.groupBy("id").agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return picked.select("id", *[F.col("_first").getField(c).alias(c) for c in payload])


def stance_counts_deduplicated(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Hourly counts where a replayed message counts once, at its first copy in the log."""
    return hourly_stance_counts(label_comments(first_copies(valid_messages(spark, root)), scorer))


def late_messages(spark: SparkSession, root: str, delay_seconds: float = 900.0) -> DataFrame:
    """Valid messages whose hour had closed under the live job's watermark when they arrived."""
    valid = valid_messages(spark, root).select("partition", "offset", "log_time", "id", "timestamp")
    return mark_late(valid, "log_time", "timestamp", delay_seconds).where("late").select(
        "partition", "offset", "id", event_time(F.col("timestamp")).alias("event_time"), event_time(F.col("watermark")).alias("watermark"))


def replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message ids carried by more than one valid record, with copies and raw variants."""
    decoded = records.decode_messages(topic_records(spark, root),
                                      keep=("partition", "offset", "log_time", "value"))
    valid = records.valid_messages(decoded)
    order = F.struct("log_time", "partition", "offset")
    grouped = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("variants"),
        F.min_by("offset", order).alias("first_offset"),
        F.max_by("offset", order).alias("last_offset"))
    return grouped.where(F.col("copies") >= 2)


def approx_hourly_messages(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct messages per hour and community, insensitive to replays."""
    valid = valid_messages(spark, root)
    return valid.groupBy(hour_start(F.col("timestamp")).alias("date"), "subreddit") \
        .agg(approx_distinct(F.col("id")).alias("comments"))


REJECT_REASONS = ("unparseable", "missing_id", "missing_time", "missing_subreddit", "missing_body")


def topic_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of the log: records, valid ones, rejects by reason and the rejected share.

    A monitor of the live job's input: a jump in one reason points at a producer fault.
    """
    decoded = records.decode_messages(topic_records(spark, root), keep=("log_time",))
    reason = records.message_reject_reason(F.col("_is_object"))
    hours = decoded.select(floor_timestamp(F.col("log_time"), HOUR).alias("hour"), reason.alias("reason"))
    counted = hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS])
    return counted.withColumn(
        "reject_share", F.try_divide((F.col("records") - F.col("valid")).cast("double"), F.col("records").cast("double")))


def late_message_rate(spark: SparkSession, root: str, delay_seconds: float = 900.0) -> DataFrame:
    """Per community: valid messages, those the live job may drop as late, and their share.

    Tells whether the 15-minute allowance suits each community's delivery delays.
    """
    valid = valid_messages(spark, root).select("log_time", "subreddit", "timestamp")
    marked = mark_late(valid, "log_time", "timestamp", delay_seconds)
    counted = marked.groupBy("subreddit").agg(F.count(F.lit(1)).alias("messages"), F.count_if("late").alias("late"))
    return counted.withColumn("share", F.try_divide(F.col("late").cast("double"), F.col("messages").cast("double")))


def stance_terms(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Words that mark each stance, by how much more often its comments have them than all do."""
    labelled = label_comments(valid_messages(spark, root), scorer)
    found = marking_terms(labelled.select("label", written_tokens(F.col("body")).alias("terms")), "terms")
    return found.withColumnRenamed("texts", "comments").drop("others")


OFFSETS_TOGETHER = 1 << 20  # of one partition that a task looks through


def topic_data_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per partition and hour of the log, the records there and those lost before them.

    Offsets rise by one, so a gap is a loss; it counts for the hour of the next record. A
    partition is looked through in stretches of offsets, joined by the last offset of each.
    """
    rows = topic_records(spark, root).select("partition", "offset", floor_timestamp(F.col("log_time"), HOUR).alias("hour"),
                                             F.floor(F.col("offset") / OFFSETS_TOGETHER).alias("stretch"))
    ends = rows.groupBy("partition", "stretch").agg(F.max("offset").alias("end"))
    before = F.lag("end", 1, -1).over(Window.partitionBy("partition").orderBy("stretch"))
    inside = F.lag("offset").over(Window.partitionBy("partition", "stretch").orderBy("offset"))
    gaps = rows.withColumn("last", inside).join(ends.select("partition", "stretch", before.alias("before")), ["partition", "stretch"])
    lost = F.col("offset") - F.coalesce("last", "before") - 1
    return gaps.groupBy("partition", "hour").agg(F.count(F.lit(1)).alias("records"), F.sum(lost).alias("lost"))
