"""Feed monitoring jobs: thread activity, volume, lateness, data quality and cheap estimates.

Everything reads the current state of each comment (latest landing) unless a job is about
the landings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.json import preview_url
from ..functions.time import day_start, event_time, hour_start, ts_seconds
from ..operators import records
from ..operators.approx import approx_distinct, approx_quantiles
from ..operators.overlap import shared_members
from .feed import comment_archive, comment_landings, post_landings


def thread_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per thread: comments, distinct authors, votes, first and last comment time."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "link_id", "author", "ups", "created_utc"])
    return comments.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.sum("ups").cast("bigint").alias("ups"),
        event_time(F.min("created_utc")).alias("first_created"),
        event_time(F.max("created_utc")).alias("last_created"),
    )


def top_threads_per_hour(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest threads of every hour by comments created in it (ties by link id).

    The rank filter lets Spark keep only the top rows per hour in each split before the
    shuffle, so an hour's threads are never all sorted in one task.
    """
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "link_id", "created_utc"])
    per_thread = comments.groupBy(hour_start(F.col("created_utc")).alias("hour"), "link_id") \
        .agg(F.count(F.lit(1)).alias("comments"))
    order = Window.partitionBy("hour").orderBy(F.desc("comments"), F.asc("link_id"))
    ranked = per_thread.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "link_id", "comments")


def hourly_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw comments, authors and votes per hour and community, before any topic filter."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "author", "ups", "created_utc"])
    return comments.groupBy(hour_start(F.col("created_utc")).alias("hour"), "subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.sum("ups").cast("bigint").alias("ups"))


def feed_lateness(spark: SparkSession, root: str, allowance_seconds: float = 900.0) -> DataFrame:
    """Per community: comments, those first landing later than the allowance, worst lag."""
    first = records.first_landing(comment_landings(spark, root), "comment_id",
                                  columns=["comment_id", "fetched_at", "subreddit", "created_utc"])
    lag = ts_seconds(F.col("fetched_at")) - F.col("created_utc")
    return first.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(lag > allowance_seconds, 1)).alias("late"),
        F.max(lag).alias("max_lag"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per community as landed: landings, comments, exact repeats, refetches and the defects
    of each comment's latest landing (no author, deleted body, no votes)."""
    landings = comment_landings(spark, root)
    deleted = F.col("body").isNull() | F.col("body").isin("[deleted]", "[removed]")
    defects = (F.when(F.col("author").isNull(), 1).otherwise(0)
               + F.when(deleted, 2).otherwise(0)
               + F.when(F.col("ups").isNull(), 4).otherwise(0))
    # One row per distinct landing; copies of a landing are equal in every column.
    per_landing = landings.groupBy("subreddit", "comment_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max(defects).alias("defects"))
    per_comment = per_landing.groupBy("subreddit", "comment_id").agg(
        F.sum("copies").alias("landings"),
        F.count(F.lit(1)).alias("distinct_landings"),
        F.max_by("defects", "fetched_at").alias("defects"))
    return per_comment.groupBy("subreddit").agg(
        F.sum("landings").cast("bigint").alias("landings"),
        F.count(F.lit(1)).alias("comments"),
        (F.sum("landings") - F.sum("distinct_landings")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("distinct_landings") > 1, 1)).alias("refetched"),
        F.count(F.when(F.col("defects").bitwiseAND(1) > 0, 1)).alias("no_author"),
        F.count(F.when(F.col("defects").bitwiseAND(2) > 0, 1)).alias("deleted_body"),
        F.count(F.when(F.col("defects").bitwiseAND(4) > 0, 1)).alias("no_ups"))


def extract_post_preview(spark: SparkSession, root: str) -> DataFrame:
    """Preview image URL of every post landing, null for any malformed preview."""
    return post_landings(spark, root).select("post_id", "fetched_at", preview_url(F.col("preview")).alias("preview_url"))


def approx_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per UTC day and community (HLL sketches)."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "author", "created_utc"])
    return comments.groupBy(day_start(F.col("created_utc")).alias("day"), "subreddit") \
        .agg(approx_distinct(F.col("author")).alias("authors"))


def approx_thread_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commenters per thread, the megathread included (HLL sketches)."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "link_id", "author"])
    return comments.groupBy("link_id").agg(approx_distinct(F.col("author")).alias("authors"))


def approx_ups_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment votes per community."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "ups"])
    q = comments.groupBy("subreddit").agg(approx_quantiles(F.col("ups"), (0.5, 0.9, 0.99)).alias("_q"))
    return q.select("subreddit", *[F.get(F.col("_q"), i).cast("int").alias(n)
                                   for i, n in enumerate(("p50", "p90", "p99"))])


def community_author_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far every two communities share their commenters; no author is named."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "author"])
    found = shared_members(comments.withColumn("subreddit", F.lower("subreddit")), "subreddit", "author")
    either = F.col("members_a") + F.col("members_b") - F.col("shared")
    return found.select(F.col("group_a").alias("community_a"), F.col("group_b").alias("community_b"), "shared",
                        F.col("members_a").alias("authors_a"), F.col("members_b").alias("authors_b"), (F.col("shared") / either).alias("overlap"))
