"""Dashboard jobs over the sink's upsert log: the hourly table and the reports drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregate, reports
from ..sources.tables import read_table
from .topic import stance_counts_backfill


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table: the upsert log applied, one row per (date, subreddit, label)."""
    return aggregate.merge_count_batches(read_table(spark, root, "count_batches"))


def merge_count_batches(spark: SparkSession, root: str) -> DataFrame:
    """Latest micro-batch value of every hourly key, with that batch id."""
    return hourly_table(spark, root)


def period_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Comments, votes and hours spanned over ``[start, end)`` (whole table by default)."""
    return reports.period_totals(hourly_table(spark, root), start, end)


def community_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.community_breakdown(hourly_table(spark, root))


def stance_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.stance_breakdown(hourly_table(spark, root))


def cumulative_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_counts(hourly_table(spark, root))


def stance_leaders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return reports.leaders(hourly_table(spark, root), "label", k)


def community_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.leaders(hourly_table(spark, root), "subreddit", k)


def hourly_stance_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_stance_share(hourly_table(spark, root))


def stance_shift(spark: SparkSession, root: str) -> DataFrame:
    return reports.stance_shift(hourly_table(spark, root))


def ups_weighted_stance_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.ups_weighted_stance_share(hourly_table(spark, root))


def community_stance_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.community_stance_matrix(hourly_table(spark, root))


def daily_stance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table rolled up to UTC days per community and stance."""
    return aggregate.daily_rollup(hourly_table(spark, root))


def reconcile_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hours, communities and stances where the live table differs from a recount of the topic.

    Shows what to repair after an outage: ``missing`` is what the live table lacks.
    """
    return aggregate.compare_counts(hourly_table(spark, root), stance_counts_backfill(spark, root))


def compact_count_log(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """The sink's upsert log with its old batches folded into one row per key."""
    return aggregate.fold_old_batches(read_table(spark, root, "count_batches"), cut)
