"""Writing jobs: archive merges are order- and replay-proof; written tables read back equal."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stancewire.plans import dashboard, feed, jobs, topic
from stancewire.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_merge_any_grouping_and_replay(spark, medium):
    landings = read_table(spark, medium, "comment_feed")
    cut = F.unix_micros("fetched_at") % 3
    parts = [landings.where(cut == i) for i in range(3)]
    whole = jobs.merge_archive(None, landings, "comment_id")
    stepwise = None
    for part in (parts[2], parts[0], parts[1], parts[0]):
        stepwise = jobs.merge_archive(stepwise, part, "comment_id").checkpoint()
    assert _same(whole, stepwise)
    assert _same(whole, feed.merge_comment_archive(spark, medium))


def test_archive_job_writes_and_merges(spark, small, scratch):
    first = jobs.merge_archive_job(spark, small, "posts", os.path.join(scratch, "v1"))
    second = jobs.merge_archive_job(spark, small, "posts", os.path.join(scratch, "v2"),
                                    previous=os.path.join(scratch, "v1"))
    assert _same(first, second)
    assert _same(first, feed.merge_post_archive(spark, small))


def test_feed_counts_through_published_messages(spark, small, scratch):
    written = jobs.feed_counts_job(spark, small, scratch)
    assert _same(written.select("date", "subreddit", "label", "comments_count", "total_ups"),
                 feed.stance_counts_from_feed(spark, small))
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert _same(rejects, feed.comment_feed_rejects(spark, small))


def test_topic_and_dashboard_tables(spark, small, scratch):
    hourly = jobs.topic_counts_job(spark, small, os.path.join(scratch, "topic"))
    assert _same(hourly.select("date", "subreddit", "label", "comments_count", "total_ups"),
                 topic.stance_counts_backfill(spark, small))
    merged = jobs.dashboard_job(spark, small, os.path.join(scratch, "dash"))
    assert _same(merged.select(*dashboard.merge_count_batches(spark, small).columns),
                 dashboard.merge_count_batches(spark, small))
    days = {p for p in os.listdir(os.path.join(scratch, "dash", "daily")) if p.startswith("day_partition=")}
    assert days


def test_run_named_job_from_the_command_line(spark, small, scratch):
    out = os.path.join(scratch, "backfill")
    jobs.main(["run", "--name", "stance_counts_backfill", "--root", small, "--out", out])
    assert _same(spark.read.parquet(out), topic.stance_counts_backfill(spark, small))
