"""Dashboard reports over the hourly table. All of them sum ``comments_count``.

Totals over the whole table are scalar subqueries (one number each), so shares never
gather rows into one task; per-hour or per-community shares use windows whose partitions
hold at most one row per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def period_totals(hourly: DataFrame, start=None, end=None) -> DataFrame:
    """Comments, votes, first and last hour and number of hours of ``[start, end)``."""
    rows = hourly
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end).cast("timestamp"))
    return rows.agg(
        F.coalesce(F.sum("comments_count"), F.lit(0)).cast("bigint").alias("comments"),
        F.sum("total_ups").cast("bigint").alias("total_ups"),
        F.min("date").alias("first_hour"),
        F.max("date").alias("last_hour"),
        F.count_distinct("date").alias("hours"),
    )


def _breakdown(hourly: DataFrame, by: str) -> DataFrame:
    sums = hourly.groupBy(by).agg(F.sum("comments_count").cast("bigint").alias("comments"))
    total = sums.agg(F.sum("comments")).scalar()
    leader = sums.agg(F.min_by(F.col(by), F.struct(-F.col("comments"), F.col(by)))).scalar()
    return sums.select(by, "comments", _share(F.col("comments"), total).alias("share"),
                       F.coalesce(F.col(by) == leader, F.lit(False)).alias("top"))


def community_breakdown(hourly: DataFrame) -> DataFrame:
    """Comments and share per community, flagging the largest (ties to the smaller name)."""
    return _breakdown(hourly, "subreddit")


def stance_breakdown(hourly: DataFrame) -> DataFrame:
    """Comments and share per label, flagging the largest (ties to the smaller name)."""
    return _breakdown(hourly, "label")


def cumulative_counts(hourly: DataFrame) -> DataFrame:
    """Comments per hour and label with the label's running total up to that hour."""
    per_hour = hourly.groupBy("date", "label").agg(F.sum("comments_count").cast("bigint").alias("comments"))
    running = Window.partitionBy("label").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("cumulative", F.sum("comments").over(running).cast("bigint"))


def leaders(hourly: DataFrame, by: str, k: int) -> DataFrame:
    """Top ``k`` values of ``by`` by comments, ties by name; ``rank`` starts at 1.

    The ordered limit runs as a distributed top-k: each partition keeps its best k rows.
    """
    sums = hourly.groupBy(by).agg(F.sum("comments_count").cast("bigint").alias("comments"))
    top = sums.orderBy(F.desc("comments"), F.asc(by)).limit(k)
    order = Window.orderBy(F.desc("comments"), F.asc(by))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), by, "comments")


def hourly_stance_share(hourly: DataFrame) -> DataFrame:
    """Per hour and label, comments over all communities and the label's share of the hour."""
    per_hour = hourly.groupBy("date", "label").agg(F.sum("comments_count").cast("bigint").alias("comments"))
    hour_total = F.sum("comments").over(Window.partitionBy("date"))
    return per_hour.withColumn("share", _share(F.col("comments"), hour_total))


def stance_shift(hourly: DataFrame) -> DataFrame:
    """Per hour and label, comments, those of the hour before (0 if none) and the change."""
    per_hour = hourly.groupBy("date", "label").agg(F.sum("comments_count").cast("bigint").alias("comments"))
    before = per_hour.select(
        (F.col("date") + F.expr("INTERVAL 1 HOUR")).alias("date"), "label",
        F.col("comments").alias("previous"))
    joined = per_hour.join(before, ["date", "label"], "left")
    return joined.select("date", "label", "comments",
                         F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"),
                         (F.col("comments") - F.coalesce("previous", F.lit(0))).cast("bigint").alias("change"))


def ups_weighted_stance_share(hourly: DataFrame) -> DataFrame:
    """Votes per label and the label's share of all votes (null when that total is 0 or null)."""
    sums = hourly.groupBy("label").agg(F.sum("total_ups").cast("bigint").alias("total_ups"))
    total = sums.agg(F.sum("total_ups")).scalar()
    return sums.withColumn("share", _share(F.col("total_ups"), total))


def community_stance_matrix(hourly: DataFrame) -> DataFrame:
    """Per community and label, comments and the label's share of the community."""
    sums = hourly.groupBy("subreddit", "label").agg(F.sum("comments_count").cast("bigint").alias("comments"))
    community_total = F.sum("comments").over(Window.partitionBy("subreddit"))
    return sums.withColumn("share", _share(F.col("comments"), community_total))
