"""Logs written batch by batch: what a batch reads, folding, and the checkpoint they belong to."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F, types as T

from stancewire.plans import streams
from stancewire.plans.models import stance_counts_with_trained_model, fit_stance_model
from stancewire.operators.models import load_scorer
from stancewire.sources import sinks, storage
from stancewire.sources.tables import read_messages, read_table
from stancewire.streaming import counts, ingest

from .test_plans import plan_text

WORDS = T.StructType().add("name", "string").add("size", "integer")


def rows(spark, names, size=1):
    return spark.createDataFrame([(n, size) for n in names], WORDS)


def test_a_read_opens_only_the_buckets_of_its_keys(spark, scratch):
    log = storage.BatchLog(spark, scratch, WORDS, "name")
    for batch in range(3):
        log.append(rows(spark, [f"k{i}" for i in range(batch, 200)], batch), batch)
    keys = spark.createDataFrame([("k0",), ("k7",), ("unknown",), (None,)], "id string")
    found = log.read(keys)
    assert sorted(map(tuple, found.collect())) == [("k0", 0, 0), ("k7", 0, 0), ("k7", 1, 1), ("k7", 2, 2)]
    assert {r[0] for r in log.read(keys, before=1).select("batch_id").collect()} == {0}
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan_text(found))[1]
    places = {int(x) for x in re.findall(r"\d+", re.search(r"IN \((.*?)\)", filters)[1])}
    assert len(places) <= 4 < storage.BUCKETS
    assert log.read(keys.where("id = 'none'")).count() == 0


def test_folding_keeps_the_rows_and_spreads_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "FOLD_AFTER", 3)
    monkeypatch.setattr(storage, "BUCKET_ROWS", 2)
    log, expected = storage.BatchLog(spark, scratch, WORDS, "name"), set()
    for batch in range(10):
        names = [f"k{i}" for i in range(batch * 5, batch * 5 + 7)]
        log.append(rows(spark, names), batch)
        log.append(rows(spark, ["again"]), batch)  # a batch that runs again changes nothing
        expected.update(names)
        assert {r.name for r in log.read().collect()} == expected
    number, buckets, _, batches = log.generation()
    assert number == 2 and buckets > storage.BUCKETS and len(batches) <= 4
    # a generation that has no rows yet is not read
    os.makedirs(os.path.join(scratch, "generation=9-16"))
    assert {r.name for r in log.read().collect()} == expected


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    log, size = storage.BatchLog(spark, scratch, WORDS, "name"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        log.append(spark.range(0, 100_000, 1, 8).select(F.lit("same").alias("name"), F.hash("id").alias("size")), 0)
    finally:
        spark.conf.set(size, before)
    assert log.read().select("size").distinct().count() > 99_000
    assert log.read().select(F.input_file_name()).distinct().count() > 1


def test_upserts_are_the_same_after_folding(spark, scratch, medium, monkeypatch):
    batches = read_table(spark, medium, "count_batches")
    most, found = batches.agg(F.max("batch_id")).first()[0] + 1, []
    for after in (100, 2):
        monkeypatch.setattr(storage, "FOLD_AFTER", after)
        target = os.path.join(scratch, str(after))
        for i in range(8):
            one = batches.where(F.floor(F.col("batch_id") * 8 / most) == i)
            sinks.upsert_counts(one.join(one.groupBy("date", "subreddit", "label").agg(F.max("batch_id").alias("batch_id")),
                                         ["date", "subreddit", "label", "batch_id"]).dropDuplicates(["date", "subreddit", "label"]), i, target)
        found.append(sorted(sinks.read_upserts(spark, target).collect(), key=str))
    assert found[0] == found[1]
    assert len(found[0]) == batches.select("date", "subreddit", "label").distinct().count()


def test_a_sink_refuses_another_checkpoint(spark, scratch, small):
    def run(checkpoint):
        stream = read_messages(spark, "parquet", os.path.join(scratch, "topic"), streaming=True)
        counts.drain(counts.run_stance_counts(stream, f"{scratch}/sink", f"{scratch}/{checkpoint}", "availableNow"))

    read_table(spark, small, "comment_messages").limit(50).write.parquet(os.path.join(scratch, "topic"))
    run("first")
    before = sinks.read_upserts(spark, f"{scratch}/sink").collect()
    run("first")
    with pytest.raises(ValueError, match="was not written with the checkpoint"):
        run("second")
    assert before and sinks.read_upserts(spark, f"{scratch}/sink").collect() == before


def test_a_time_just_under_the_hour_stays_in_its_hour(spark, scratch):
    # made up for the test: the last double before 12:00
    line = ('{"timestamp": 1709899199.9999998, "id": "a", "body": "b", "author": null, "subreddit_id": null, "subreddit": "s", '
            '"ups": 1, "parent_content": null, "submission_title": null, "submission_text": null}')
    spark.createDataFrame([(line,)], "value string").write.text(os.path.join(scratch, "topic"))
    stream = read_messages(spark, "text", os.path.join(scratch, "topic"), streaming=True)
    counts.drain(counts.run_stance_counts(stream, f"{scratch}/sink", f"{scratch}/checkpoint", "availableNow"))
    assert [r.date for r in sinks.read_upserts(spark, f"{scratch}/sink").collect()] == [dt.datetime(2024, 3, 8, 11)]


def test_the_live_job_labels_with_a_saved_model(spark, small, scratch):
    path = os.path.join(scratch, "model")
    fit_stance_model(spark, small, path)
    live = streams.stance_counts_stream_with_trained_model(spark, small, path)
    batch = stance_counts_with_trained_model(spark, small, load_scorer(path).model)
    assert sorted(live.collect(), key=str) == sorted(batch.collect(), key=str)
    assert {r.label for r in live.collect()} > {"neutral"}


def test_a_comment_batch_reads_only_its_own_parts_of_the_logs(spark, small, scratch, monkeypatch):
    """Of the logs of posts, comments and published ids, a batch of one comment opens a few buckets."""
    names = streams._tracked(spark, small)
    comments = read_table(spark, small, "comment_feed")
    ingest.ingest_post_batch(read_table(spark, small, "post_feed"), 0, scratch, names, streams.ingest.DEFAULT_KEYWORDS)
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    ingest.ingest_comment_batch(comments, 0, scratch, names, late)
    known = ingest.published_ids(spark, scratch, "comments").read().first().id
    opened, read = [], storage.BatchLog.read

    def watched(self, keys=None, before=None):
        found = read(self, keys, before)
        filters = re.search(r"PartitionFilters: \[(.*)\]", plan_text(found))
        opened.append((self.key, filters[1] if filters else "nothing to read"))
        return found

    monkeypatch.setattr(storage.BatchLog, "read", watched)
    ingest.ingest_comment_batch(comments.where(F.col("comment_id") == known), 1, scratch, names, late)
    assert [key for key, _ in opened] == ["post_id", "id", "comment_id"]
    assert all(re.search(r"bucket#\d+ = \d+", filters) for _, filters in opened[:2])
    assert opened[2][1] == "nothing to read"  # it was published before
