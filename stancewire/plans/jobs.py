"""Batch jobs that write their results: archives, keyed tables, quarantine, messages.

Every writer produces a complete table at a new path (or replaces one partition), so a
rerun after a failure gives the same content and readers never see half a result.

Command line::

    python -m stancewire.plans.jobs merge-archive --root R --kind comments --out O [--previous P]
    python -m stancewire.plans.jobs feed-counts --root R --out O
    python -m stancewire.plans.jobs topic-counts --root R --out O
    python -m stancewire.plans.jobs dashboard --root R --out O
    python -m stancewire.plans.jobs post-messages --root R --out O
    python -m stancewire.plans.jobs erase-deleted --root R --out O
    python -m stancewire.plans.jobs annotations --root R --out O
    python -m stancewire.plans.jobs missed-comments --root R --out O
    python -m stancewire.plans.jobs run --name stance_counts_backfill --root R --out O
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import aggregate, records
from ..operators.classify import label_comments
from ..sources.sinks import publish_messages, write_keyed_table
from ..sources.schemas import COMMENT_FEED
from ..sources.storage import DayTable, write_once
from ..sources.tables import read_table
from . import dashboard, evaluation, feed, models, monitoring, streams, topic

ARCHIVE_KEYS = {"comments": ("comment_feed", "comment_id"), "posts": ("post_feed", "post_id")}


def merge_archive(archive: DataFrame | None, landings: DataFrame, key: str) -> DataFrame:
    """The archive after merging a batch of landings: per key, the newest landing.

    Taking the newest landing is associative, commutative and idempotent, so merging
    batches in any grouping or order, or one batch twice, gives the same archive.
    """
    rows = landings if archive is None else archive.unionByName(landings)
    return records.latest_landing(rows, key, columns=landings.columns)


def merge_archive_job(spark: SparkSession, root: str, kind: str, out: str,
                      previous: str | None = None) -> DataFrame:
    """Merge a kind's landed feed into an archive written at ``out`` (a new path)."""
    table, key = ARCHIVE_KEYS[kind]
    landings = read_table(spark, root, table)
    old = spark.read.schema(landings.schema).parquet(previous) if previous else None
    merged = merge_archive(old, landings, key)
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected rows with their reason to a quarantine table, once per run folder."""
    write_once(rejects, path)


def feed_counts_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From the raw feeds: quarantine rejects, publish comment messages as JSON lines, then
    count the published messages per hour, community and stance into a keyed table."""
    quarantine(feed.comment_feed_rejects(spark, root), f"{out}/rejects")
    publish_messages(feed.ingest_comment_feed(spark, root), "comments", f"{out}/messages")
    messages = spark.read.text(f"{out}/messages/comments").select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("log_time"), "value")
    valid, _ = records.split_message_rejects(messages)
    hourly = aggregate.hourly_stance_counts(label_comments(valid))
    write_keyed_table(hourly, f"{out}/hourly")
    return spark.read.parquet(f"{out}/hourly").drop("day_partition")


def post_messages_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From the landed posts: quarantine those without an author, publish the others as JSON lines."""
    outcomes = feed.post_message_outcomes(spark, root)
    quarantine(outcomes.where("reason is not null").select(F.col("id").alias("post_id"), "reason"), f"{out}/rejects")
    write_once(outcomes.where("reason is null").select("value"), f"{out}/messages/posts", "text")
    return spark.read.text(f"{out}/messages/posts")


def erase_deleted_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Keep the landed comments at ``out``, by day of landing, without what was deleted since.

    Landings that the table lacks are added. Then the days with landings of deleted comments
    are replaced, all in one step; the others are left alone, and a second run writes nothing.
    """
    table = DayTable(spark, out, COMMENT_FEED, "fetched_at")
    landed, stored = feed.comment_landings(spark, root), table.read()
    day, key = F.date_format("fetched_at", "yyyy-MM-dd"), ["comment_id", "fetched_at"]
    new = landed.join(stored.select(*key), key, "left_anti").withColumn("day", day)
    rows = stored.unionByName(new)
    clean = records.erase_deleted(rows)
    changed = rows.exceptAll(clean).select("day").union(new.select("day")).distinct()
    days = [r.day for r in changed.collect()]
    if days:
        table.replace(clean.where(F.col("day").isin(days)))
    return table.read().drop("day")


def topic_counts_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From the landed topic: quarantine invalid records, write the keyed hourly table."""
    quarantine(topic.split_message_rejects(spark, root), f"{out}/rejects")
    write_keyed_table(topic.stance_counts_backfill(spark, root), f"{out}/hourly")
    return spark.read.parquet(f"{out}/hourly").drop("day_partition")


def dashboard_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply the sink's upsert log into a day-partitioned keyed table and write the daily
    rollup beside it."""
    write_keyed_table(dashboard.merge_count_batches(spark, root), f"{out}/hourly")
    write_keyed_table(dashboard.daily_stance_rollup(spark, root), f"{out}/daily")
    return spark.read.parquet(f"{out}/hourly").drop("day_partition")


def find_job(name: str):
    """A named job of the plan modules, as a function of ``(spark, root)``."""
    for module in (feed, topic, dashboard, monitoring, evaluation, models, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")


def run_job(spark: SparkSession, name: str, root: str, out: str) -> DataFrame:
    """Run a named job and write its result to ``out`` as Parquet (a new path)."""
    find_job(name)(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def main(argv=None) -> None:
    from ..session import build_session

    parser = argparse.ArgumentParser(prog="stancewire.plans.jobs")
    parser.add_argument("job", choices=["merge-archive", "feed-counts", "topic-counts", "dashboard", "post-messages", "erase-deleted",
                                        "annotations", "missed-comments", "run"])
    parser.add_argument("--name", help="job to run with 'run'")
    parser.add_argument("--root", required=True, help="folder of the landed tables")
    parser.add_argument("--out", required=True, help="output folder (new, except for erase-deleted; for missed-comments that of the ingestion)")
    parser.add_argument("--kind", choices=sorted(ARCHIVE_KEYS), default="comments")
    parser.add_argument("--previous", help="archive to merge into")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "merge-archive":
        merge_archive_job(spark, args.root, args.kind, args.out, args.previous)
    elif args.job == "feed-counts":
        feed_counts_job(spark, args.root, args.out)
    elif args.job == "topic-counts":
        topic_counts_job(spark, args.root, args.out)
    elif args.job == "post-messages":
        post_messages_job(spark, args.root, args.out)
    elif args.job == "erase-deleted":
        erase_deleted_job(spark, args.root, args.out)
    elif args.job == "annotations":
        models.consolidate_annotations(spark, args.root, args.out)
    elif args.job == "missed-comments":
        streams.publish_missed_comments(spark, args.root, args.out)
    elif args.job == "run":
        run_job(spark, args.name, args.root, args.out)
    else:
        dashboard_job(spark, args.root, args.out)


if __name__ == "__main__":
    main()
