"""Jobs that keep the stored tables right: deletions, post messages, shared audiences, lost records."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancewire.operators import overlap
from stancewire.operators.aggregate import compare_counts, fold_old_batches, merge_count_batches
from stancewire.operators.records import erase_deleted
from stancewire.plans import feed, jobs, topic
from stancewire.sources.schemas import COMMENT_FEED, POST_MESSAGE
from stancewire.sources.tables import read_table

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 4, 12)


def landing(name, day, body="text", author="someone"):
    """A comment landing made up for the test."""
    return (name, 1.0, START + day * DAY, body, author, "t5_a", "News", 1, "t3_p", "t3_p")


def test_deletions_reach_the_stored_days_that_hold_them(spark, scratch):
    def land(rows):
        spark.createDataFrame(rows, COMMENT_FEED).write.mode("overwrite").parquet(os.path.join(scratch, "comment_feed.parquet"))
        return sorted((r.comment_id, r.fetched_at.day, r.body, r.author) for r in jobs.erase_deleted_job(spark, scratch, out).collect())

    def changes():
        return {name: sorted(x for x in os.listdir(os.path.join(out, name)) if x.startswith("day=")) for name in os.listdir(out) if "change" in name}

    out = os.path.join(scratch, "landings")
    rows = [landing("a", 0, "first"), landing("a", 0, "first"), landing("b", 0, "kept"), landing("c", 1, "old")]
    assert land(rows) == [("a", 4, "first", "someone")] * 2 + [("b", 4, "kept", "someone"), ("c", 5, "old", "someone")]
    rows += [landing("a", 3, "[deleted]", None), landing("b", 2, "edited")]
    expected = [("a", 4, "[deleted]", None)] * 2 + [("a", 7, "[deleted]", None), ("b", 4, "kept", "someone"),
                                                    ("b", 6, "edited", "someone"), ("c", 5, "old", "someone")]
    assert land(rows) == expected
    after = changes()
    assert after == {"change=0": ["day=2024-03-04", "day=2024-03-05"], "change=1": ["day=2024-03-04", "day=2024-03-06", "day=2024-03-07"]}
    assert land(rows) == expected and changes() == after


def test_erasing_twice_changes_nothing(spark, medium):
    once = feed.erase_deleted_comments(spark, medium)
    twice = erase_deleted(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.count() == read_table(spark, medium, "comment_feed").count()


@pytest.mark.parametrize("block", [3, 100])
def test_shared_members_of_very_active_ones(spark, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK", block)
    rng = random.Random(block)
    members = {f"g{i}": {f"m{rng.randrange(30)}" for _ in range(rng.randrange(1, 9))} for i in range(40)}
    for i in range(35):
        members[f"g{i}"].add("everywhere")
    rows = [(g, m) for g, own in members.items() for m in own] * 2 + [("g1", None), (None, "m1")]
    found = overlap.shared_members(spark.createDataFrame(rows, "grp string, person string"), "grp", "person").collect()
    assert sorted(map(tuple, found)) == sorted(
        (a, b, len(members[a] & members[b]), len(members[a]), len(members[b]))
        for a in members for b in members if a < b and members[a] & members[b])


def test_post_messages_are_published_once(spark, medium, scratch):
    for _ in range(2):
        lines = jobs.post_messages_job(spark, medium, scratch).collect()
    posts = {r.id: r for r in feed.ingest_post_feed(spark, medium).collect()}
    parsed = spark.createDataFrame(lines).select(F.from_json("value", POST_MESSAGE).alias("m")).select("m.*").collect()
    assert len(parsed) == len(posts) and {r.id: r for r in parsed} == posts
    assert all(len(json.loads(r.value)) == 11 for r in lines)
    aside = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    outcomes = feed.post_message_outcomes(spark, medium).collect()
    assert Counter(r.post_id for r in aside) == Counter(r.id for r in outcomes if r.reason) and aside
    assert all((r.value is None) != (r.reason is None) for r in outcomes)


def test_hourly_tables_are_compared_null_safe(spark):
    schema = "date timestamp, subreddit string, label string, comments_count bigint, total_ups bigint"
    live = spark.createDataFrame([(START, "a", "x", 3, None), (START, "b", "x", 3, 5), (START, None, "x", 1, 1), (START, "d", "x", 2, 2)], schema)
    again = spark.createDataFrame([(START, "a", "x", 3, None), (START, "b", "x", 3, None), (START, None, "x", 1, 1), (START, "e", "x", 4, None)], schema)
    assert sorted(tuple(r)[1:] for r in compare_counts(live, again).collect()) == [
        ("b", "x", 3, 3, 5, None, 0), ("d", "x", 2, 0, 2, None, -2), ("e", "x", 0, 4, None, None, 4)]


def test_folding_the_count_log_keeps_the_hourly_table(spark, medium):
    log = read_table(spark, medium, "count_batches")
    for cut in (None, *[r[0] for r in log.select(F.percentile("batch_id", F.lit(0.7)).cast("long")).collect()]):
        folded = fold_old_batches(log, cut)
        before, after = merge_count_batches(log), merge_count_batches(folded)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        assert folded.exceptAll(fold_old_batches(folded, cut)).isEmpty() or cut is None
        assert folded.columns == log.columns and folded.count() < log.count()


def test_lost_records_are_found_across_stretches_of_offsets(spark, small, monkeypatch):
    whole = sorted(map(tuple, topic.topic_data_loss(spark, small).collect()))
    monkeypatch.setattr(topic, "OFFSETS_TOGETHER", 3)
    assert sorted(map(tuple, topic.topic_data_loss(spark, small).collect())) == whole
    ends = {r[0]: r[1] for r in read_table(spark, small, "comment_messages").groupBy("partition").agg(F.max("offset")).collect()}
    assert {p: sum(r[2] + r[3] for r in whole if r[0] == p) - 1 for p in ends} == ends
