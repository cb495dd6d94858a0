"""Hourly stance counts and the keyed tables built from them.

The hourly table is keyed by ``(date, subreddit, label)``; ``date`` is the start of the
UTC hour. Counts are running totals per key, so every report over it sums
``comments_count`` and never counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.time import DAY, floor_timestamp, hour_start

KEY = ("date", "subreddit", "label")


def hourly_stance_counts(labelled: DataFrame, time_col: str = "timestamp",
                         id_col: str = "id") -> DataFrame:
    """Count comments (non-null ids, not distinct) and sum votes per hour, community, label.

    ``time_col`` holds epoch seconds. A group whose votes are all null sums to null; groups
    without rows are absent. The aggregate is computed partially before the shuffle.
    """
    return (labelled
            .groupBy(hour_start(F.col(time_col)).alias("date"), "subreddit", "label")
            .agg(F.count(id_col).alias("comments_count"),
                 F.sum("ups").cast("bigint").alias("total_ups")))


def merge_count_batches(batches: DataFrame) -> DataFrame:
    """Apply an upsert log: per key the row of its greatest ``batch_id``.

    Retried copies of a batch are identical, so the result is the same for any grouping,
    order or repetition of the log. A null ``total_ups`` survives because the whole row is
    picked as one struct.
    """
    picked = batches.groupBy(*KEY).agg(
        F.max_by(F.struct("comments_count", "total_ups"), F.col("batch_id")).alias("_row"),
        F.max("batch_id").alias("batch_id"))
    return picked.select(*KEY, F.col("_row.comments_count").alias("comments_count"),
                         F.col("_row.total_ups").alias("total_ups"), "batch_id")


def fold_old_batches(log: DataFrame, cut: int | None = None, keep: str = "24 hours") -> DataFrame:
    """An upsert log in which the batches up to ``cut`` are one row per key.

    That row is the one with the greatest ``batch_id``, with all its values. Later rows stay,
    retried copies once. By default ``cut`` is the last batch with a row written at least
    ``keep`` before the newest one. ``merge_count_batches`` gives the same table as before.
    """
    if cut is None:
        newest = log.agg(F.max("written_at")).first()[0]
        old = F.col("written_at") <= F.lit(newest) - F.expr(f"INTERVAL {keep}")
        cut = log.where(old).agg(F.max("batch_id")).first()[0]
    later = F.when(F.col("batch_id") > F.lit(cut), F.col("batch_id")) if cut is not None else F.col("batch_id")
    picked = log.groupBy(*KEY, later.alias("_later")).agg(F.max_by(F.struct(*log.columns), "batch_id").alias("_row"))
    return picked.select("_row.*")


def compare_counts(live: DataFrame, recount: DataFrame) -> DataFrame:
    """Keys whose totals differ between two hourly tables, or that only one of them has.

    Null parts of a key are equal to each other, and so are null votes. One shuffle brings
    both tables' rows of a key together.
    """
    def side(table: DataFrame, name: str, other: str) -> DataFrame:
        none = F.lit(None).cast("bigint")
        return table.select(*KEY, F.col("comments_count").alias(f"{name}_comments"), F.col("total_ups").alias(f"{name}_ups"),
                            none.alias(f"{other}_comments"), none.alias(f"{other}_ups"))

    values = ["live_comments", "recount_comments", "live_ups", "recount_ups"]
    both = side(live, "live", "recount").unionByName(side(recount, "recount", "live"))
    keys = both.groupBy(*KEY).agg(*[F.max(v).alias(v) for v in values])
    same = F.col("live_comments").eqNullSafe(F.col("recount_comments")) & F.col("live_ups").eqNullSafe(F.col("recount_ups"))
    counts = {v: F.coalesce(v, F.lit(0)).cast("bigint") for v in values[:2]}
    return keys.where(~same).select(*KEY, *[c.alias(v) for v, c in counts.items()], *values[2:],
                                    (counts["recount_comments"] - counts["live_comments"]).alias("missing"))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly rows summed to UTC days per community and label."""
    return (hourly.groupBy(floor_timestamp(F.col("date"), DAY).alias("day"), "subreddit", "label")
            .agg(F.sum("comments_count").cast("bigint").alias("comments"),
                 F.sum("total_ups").cast("bigint").alias("total_ups"),
                 F.count(F.lit(1)).alias("hours")))
