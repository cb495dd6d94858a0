"""Streaming jobs: scripted late rows, restarts, replays and micro-batch independence."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from stancewire.config import DEFAULT_KEYWORDS, TOKEN_PATTERN
from stancewire.functions.porter import stem
from stancewire.plans import feed, streams, topic
from stancewire.sources.schemas import COMMENT_MESSAGE
from stancewire.sources.sinks import read_upserts, upsert_counts
from stancewire.sources.tables import read_messages, read_table, stream_table
from stancewire.streaming import counts, ingest

# Scripted topic messages (made up for the test): id, time of day, votes. One community,
# bodies without lexicon words, so every message is labelled neutral.
FILES = [
    [("a", "10:05", 3), ("b", "10:50", 2)],
    [("c", "10:10", 1), ("d", "11:20", 4)],
    [("e", "10:30", 7), ("d", "11:20", 4)],
    [("f", "10:40", 9), ("g", "11:30", None)],
]


def _message(mid, hhmm, ups):
    h, m = map(int, hhmm.split(":"))
    ts = dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc).timestamp()
    return json.dumps({"timestamp": ts, "id": mid, "body": "plain words", "author": "u",
                       "subreddit_id": "t5_x", "subreddit": "news", "ups": ups,
                       "parent_content": None, "submission_title": "t", "submission_text": ""})


def _write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"part-{i}.json")
        with open(path, "w") as fh:
            fh.write("\n".join(_message(*r) for r in rows) + "\n")
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


def _hours(df):
    return {(r.date.replace(tzinfo=None).hour): (r.comments_count, r.total_ups) for r in df.collect()}


def _run(spark, src, run, files_per_trigger=1):
    stream = read_messages(spark, "text", src, {"maxFilesPerTrigger": str(files_per_trigger)}, streaming=True)
    counts.drain(counts.run_pipeline(stream, f"{run}/sink", f"{run}/ckpt", trigger="availableNow",
                                     rejects=f"{run}/rejects"))
    return read_upserts(spark, f"{run}/sink")


def test_scripted_late_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_files(src, FILES)
    result = _hours(_run(spark, src, os.path.join(scratch, "run")))
    # c is behind the watermark but its window is open; d counts twice; f is always late.
    assert result == {10: (4, 13), 11: (3, 8)}


@pytest.mark.parametrize("stops", [False, True])
def test_dropped_messages_are_listed(spark, scratch, stops):
    """Every message is either counted or listed as late, also when the job stops in between."""
    src, run = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    files = [*FILES, [("h", "12:50", 1), ("i", "10:59", 1)], [("j", "11:59", 1), ("k", "12:10", 1)], [("l", "11:01", 1), ("m", "13:30", 1)]]
    for upto in range(1, len(files) + 1) if stops else [len(files)]:
        _write_files(src, files[:upto])
        stream = read_messages(spark, "text", src, {"maxFilesPerTrigger": "1"}, streaming=True)
        counts.drain(counts.run_pipeline(stream, f"{run}/sink", f"{run}/ckpt", trigger="availableNow", late=f"{run}/late"))
    counted = sum(r.comments_count for r in read_upserts(spark, f"{run}/sink").collect())
    late = spark.read.parquet(f"{run}/late").collect()
    assert {"f", "i", "l"} <= {r.id for r in late} and len({r.id for r in late}) == len(late)
    assert counted + len(late) == sum(map(len, files))


def test_restart_from_checkpoint_does_not_double_count(spark, scratch):
    src = os.path.join(scratch, "in")
    run = os.path.join(scratch, "run")
    _write_files(src, FILES[:2])
    first = _hours(_run(spark, src, run))
    assert first == {10: (3, 6), 11: (1, 4)}
    for i, rows in enumerate(FILES[2:], start=2):
        path = os.path.join(src, f"part-{i}.json")
        with open(path, "w") as fh:
            fh.write("\n".join(_message(*r) for r in rows) + "\n")
    second = _hours(_run(spark, src, run))
    assert second[11] == (3, 8)
    assert second[10][0] in (3, 4)


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = [(dt.datetime(2024, 1, 1, 10), "news", "neutral", 2, 5)]
    df = spark.createDataFrame(rows, "date timestamp, subreddit string, label string, comments_count bigint, total_ups bigint")
    upsert_counts(df, 0, scratch)
    upsert_counts(df, 0, scratch)
    later = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10), "news", "neutral", 3, None)], df.schema)
    upsert_counts(later, 1, scratch)
    out = read_upserts(spark, scratch).collect()
    assert len(out) == 1 and out[0].comments_count == 3 and out[0].total_ups is None


def test_drained_stream_equals_backfill(spark, medium):
    stream = streams.stance_counts_stream(spark, medium)
    batch = topic.stance_counts_backfill(spark, medium)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def brute_force_comment_ingest(spark, root):
    """Landing-by-landing acceptance, written plainly in pandas."""
    from pyspark.ml.feature import StopWordsRemover

    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    pattern = regex.compile(TOKEN_PATTERN)
    targets = {stem(k) for k in DEFAULT_KEYWORDS}
    posts = read_table(spark, root, "post_feed").toPandas()
    comments = read_table(spark, root, "comment_feed").toPandas().drop_duplicates(["comment_id", "fetched_at"])
    tracked = {r.display_name.lower() for r in read_table(spark, root, "communities").collect() if r.tracked}

    def relevant(title, text):
        words = ((title or "") + " " + (text if isinstance(text, str) else "")).lower()
        return any(stem(t) in targets for t in pattern.findall(words) if t not in stops)

    post_hist = {}
    for r in posts.sort_values("fetched_at").itertuples():
        post_hist.setdefault(r.post_id, []).append((r.fetched_at, relevant(r.title, r.selftext), r.title, r.selftext))
    body_hist = {}
    for r in comments.sort_values("fetched_at").itertuples():
        body_hist.setdefault(r.comment_id, []).append((r.fetched_at, r.body))

    def as_of(hist, at):
        best = None
        for entry in hist or []:
            if entry[0] <= at:
                best = entry
        return best

    out = {}
    for r in comments.sort_values("fetched_at").itertuples():
        if r.comment_id in out or r.subreddit.lower() not in tracked:
            continue
        if r.author is None or r.body is None:
            continue
        post = as_of(post_hist.get(r.link_id[3:]), r.fetched_at)
        if post is None or not post[1]:
            continue
        parent = as_of(body_hist.get(r.parent_id[3:]), r.fetched_at) if r.parent_id.startswith("t1_") else None
        ups = None if pd.isna(r.ups) else int(r.ups)
        out[r.comment_id] = (r.created_utc, r.comment_id, r.body, r.author, r.subreddit_id, r.subreddit, ups,
                             parent[1] if parent else None, post[2],
                             post[3] if isinstance(post[3], str) else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comment_ingest_stream_matches_landing_by_landing(spark, scale):
    from .conftest import scale_dir

    root = scale_dir(scale)
    got = {r.id: tuple(r) for r in streams.ingest_comment_stream(spark, root).collect()}
    expected = brute_force_comment_ingest(spark, root)
    assert got == expected


def _cut(feed, folder, parts):
    """The feed as files in landing order, one per micro-batch; the bounds between them."""
    at = F.unix_micros("fetched_at")
    bounds = feed.select(F.percentile_approx(at, [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    for i, (low, high) in enumerate(zip([-1, *bounds], [*bounds, 1 << 62])):
        feed.where((at > low) & (at <= high)).coalesce(1).write.parquet(os.path.join(folder, f"chunk={i}"))
        time.sleep(0.05)


def _read_cut(spark, feed, pattern):
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(pattern))


def _published_comments(spark, out):
    rows = ingest.read_published(spark, out, "comments", COMMENT_MESSAGE).collect()
    found = {r.id: tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


LATER = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def test_comment_ingest_independent_of_batch_sizes(spark, small, scratch):
    names = streams._tracked(spark, small)
    feed = read_table(spark, small, "comment_feed")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("landings", "out", "ckpt"))
    _cut(feed, src, 6)
    counts.drain([ingest.run_post_ingest(stream_table(spark, small, "post_feed"), out, ckpt, names)])
    counts.drain([ingest.run_comment_ingest(_read_cut(spark, feed, src), out, ckpt, names, posts_until=LATER)])
    assert _published_comments(spark, out) == brute_force_comment_ingest(spark, small)


def test_comments_wait_for_their_posts(spark, small, scratch, monkeypatch):
    """Comments run ahead of posts, and a stop falls between publishing and logging the ids."""
    names = streams._tracked(spark, small)
    comments, posts = read_table(spark, small, "comment_feed"), read_table(spark, small, "post_feed")
    out = os.path.join(scratch, "out")
    _cut(comments, os.path.join(scratch, "comments"), 4)
    _cut(posts, os.path.join(scratch, "posts"), 3)

    def batch(kind, i):
        return spark.read.schema((comments if kind == "comments" else posts).schema).parquet(
            os.path.join(scratch, kind, f"chunk={i}"))

    ingest.ingest_comment_batch(batch("comments", 0), 0, out, names)
    assert not _published_comments(spark, out)
    ingest.ingest_post_batch(batch("posts", 0), 0, out, names, DEFAULT_KEYWORDS)

    def publish_then_stop(*args, **kwargs):
        publish(*args, **kwargs)
        raise RuntimeError("stopped")

    publish = ingest.publish_batch
    monkeypatch.setattr(ingest, "publish_batch", publish_then_stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.ingest_comment_batch(batch("comments", 1), 1, out, names)
    monkeypatch.setattr(ingest, "publish_batch", publish)
    ingest.ingest_post_batch(batch("posts", 1), 1, out, names, DEFAULT_KEYWORDS)
    ingest.ingest_comment_batch(batch("comments", 1), 1, out, names)
    ingest.ingest_comment_batch(batch("comments", 2), 2, out, names)
    ingest.ingest_post_batch(batch("posts", 2), 2, out, names, DEFAULT_KEYWORDS)
    ingest.ingest_comment_batch(batch("comments", 3), 3, out, names, posts_until=LATER)
    assert _published_comments(spark, out) == brute_force_comment_ingest(spark, small)


def test_both_ingestions_side_by_side(spark, small, scratch):
    names = streams._tracked(spark, small)
    comments, posts = read_table(spark, small, "comment_feed"), read_table(spark, small, "post_feed")
    src, late, out, ckpt = (os.path.join(scratch, x) for x in ("comments", "late", "out", "ckpt"))
    _cut(comments, src, 3)
    running = [ingest.run_comment_ingest(_read_cut(spark, comments, src), out, ckpt, names, "200 milliseconds")]
    try:
        running[0].processAllAvailable()
        running.append(ingest.run_post_ingest(stream_table(spark, small, "post_feed"), out, ckpt, names,
                                              trigger="200 milliseconds"))
        running[1].processAllAvailable()
    finally:
        for query in running:
            query.stop()
    # One more landing, a copy of an old one, lets the held comments go.
    comments.orderBy("fetched_at").limit(1).coalesce(1).write.parquet(late)
    os.rename(late, os.path.join(src, "chunk=9"))
    counts.drain([ingest.run_comment_ingest(_read_cut(spark, comments, src), out, ckpt, names, posts_until=LATER)])
    assert _published_comments(spark, out) == brute_force_comment_ingest(spark, small)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_ingest_stream_first_accepted_landing(spark, scale):
    from .conftest import scale_dir

    small = scale_dir(scale)
    posts = read_table(spark, small, "post_feed").toPandas()
    tracked = {r.display_name.lower() for r in read_table(spark, small, "communities").collect() if r.tracked}
    expected = {}
    for r in posts.sort_values("fetched_at").itertuples():
        if r.post_id in expected or r.subreddit.lower() not in tracked or r.author is None:
            continue
        expected[r.post_id] = (r.created_utc, r.title, r.selftext if isinstance(r.selftext, str) else None,
                               r.author, int(r.ups), int(r.num_comments))
    got = {r.id: (r.timestamp, r.title, r.text, r.author, r.ups, r.num_comments)
           for r in streams.ingest_post_stream(spark, small).collect()}
    assert got == expected


def test_feed_stream_counts_are_bounded_by_published_rows(spark, small):
    from stancewire.operators.aggregate import hourly_stance_counts
    from stancewire.operators.classify import label_comments

    published = streams.ingest_comment_stream(spark, small)
    full = {(r.date, r.subreddit, r.label): (r.comments_count, r.total_ups)
            for r in hourly_stance_counts(label_comments(published)).collect()}
    got = {(r.date, r.subreddit, r.label): (r.comments_count, r.total_ups)
           for r in streams.stance_counts_feed_stream(spark, small).collect()}
    assert set(got) <= set(full)
    assert all(got[k][0] <= full[k][0] for k in got)
    # Drained in one micro-batch nothing is late, so every key is complete.
    assert got == full


def test_live_trigger_updates_as_files_arrive(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    run = os.path.join(scratch, "run")
    stream = read_messages(spark, "text", src, {"maxFilesPerTrigger": "1"}, streaming=True)
    queries = counts.run_stance_counts(stream, f"{run}/sink", f"{run}/ckpt", trigger="200 milliseconds")
    seen = []
    try:
        for i, rows in enumerate(FILES):
            hidden = os.path.join(src, f"_writing-{i}")
            with open(hidden, "w") as fh:
                fh.write("\n".join(_message(*r) for r in rows) + "\n")
            os.rename(hidden, os.path.join(src, f"part-{i}.json"))
            queries[0].processAllAvailable()
            seen.append(_hours(read_upserts(spark, f"{run}/sink")))
    finally:
        for q in queries:
            q.stop()
    assert seen[0] == {10: (2, 5)}
    assert seen[1] == {10: (3, 6), 11: (1, 4)}
    # e (10:30) is dropped when a batch without data has moved the watermark past 11:05 first.
    assert seen[2][11] == (2, 8) and seen[2][10] in ((3, 6), (4, 13))
    assert seen[3][11] == (3, 8)


def test_live_job_quarantines_invalid_records(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_files(src, FILES[:1])
    # A made-up truncated record and one without a body, in a later file.
    bad = os.path.join(src, "part-9.json")
    with open(bad, "w") as fh:
        fh.write('{"timestamp": 1704103500.0, "id": "z1", "bo\n')
        fh.write(json.dumps({"timestamp": 1704103500.0, "id": "z2", "subreddit": "news"}) + "\n")
    stamp = time.time()
    os.utime(bad, (stamp, stamp))
    run = os.path.join(scratch, "run")
    result = _hours(_run(spark, src, run))
    assert result == {10: (2, 5)}
    rejects = {r.reason for r in spark.read.parquet(os.path.join(run, "rejects")).collect()}
    assert rejects == {"unparseable", "missing_body"}


def test_live_job_command_drains_a_folder(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_files(src, FILES)
    run = os.path.join(scratch, "run")
    counts.main(["--format", "text", "--source", src, "--option", "maxFilesPerTrigger=1",
                 "--sink", f"{run}/sink", "--checkpoint", f"{run}/ckpt", "--trigger", "availableNow"])
    assert _hours(read_upserts(spark, f"{run}/sink")) == {10: (4, 13), 11: (3, 8)}


def test_ingest_command_publishes_comments(spark, small, scratch):
    for name in ("post_feed", "comment_feed", "communities"):
        read_table(spark, small, name).write.parquet(os.path.join(scratch, name))
    out = os.path.join(scratch, "out")
    ingest.main(["--posts", os.path.join(scratch, "post_feed"), "--comments", os.path.join(scratch, "comment_feed"),
                 "--communities", os.path.join(scratch, "communities"), "--out", out,
                 "--checkpoint", os.path.join(scratch, "ckpt")])
    got = {r.id: tuple(r) for r in ingest.read_published(spark, out, "comments", COMMENT_MESSAGE).collect()}
    assert got == brute_force_comment_ingest(spark, small)


def test_missed_comments_are_published_once(spark, small, scratch):
    """Half of the comments are ingested, the catch-up runs twice, then the other half arrives."""
    names = streams._tracked(spark, small)
    landed, out, ckpt = read_table(spark, small, "comment_feed"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _cut(landed, scratch, 2)
    counts.drain([ingest.run_post_ingest(stream_table(spark, small, "post_feed"), out, ckpt, names)])
    halves = [spark.read.schema(landed.schema).parquet(os.path.join(scratch, f"chunk={i}")) for i in range(2)]
    ingest.ingest_comment_batch(halves[0], 0, out, names, posts_until=LATER)
    wanted = {r.id: r for r in feed.ingest_comment_feed(spark, small).collect()}

    def published(kind):
        return [r.id for r in ingest.read_published(spark, out, kind, COMMENT_MESSAGE).collect()]

    first = set(published("comments"))
    missed = streams.publish_missed_comments(spark, small, out).collect()
    assert {r.id: r for r in missed} == {key: row for key, row in wanted.items() if key not in first}
    assert len(missed) == len({r.id for r in missed}) > 0
    assert streams.publish_missed_comments(spark, small, out).count() == len(missed)
    ingest.ingest_comment_batch(halves[1], 1, out, names, posts_until=LATER)
    every = published("comments") + published("missed_comments")
    assert len(every) == len(set(every)) and set(wanted) <= set(every)


def test_comments_without_a_parent_are_spread_over_the_tasks(spark):
    when, off = dt.datetime(2024, 3, 8), {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    parent = F.when(F.col("id") % 10 == 0, F.lit("t1_c1")).otherwise(F.lit("t3_p"))
    landings = spark.range(0, 1000, 1, 4).select(F.concat(F.lit("c"), "id").alias("comment_id"), parent.alias("parent_id"),
                                                 F.lit(when).alias("fetched_at"))
    texts = spark.createDataFrame([("c1", when, "text")], ingest.COMMENT_BODIES)
    before = {key: spark.conf.get(key) for key in off}
    try:
        for key, value in off.items():
            spark.conf.set(key, value)
        found = ingest.with_parent_text(landings, texts).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.comment_id: r.parent_content for r in found} == {f"c{i}": None if i % 10 else "text" for i in range(1000)}
    assert max(Counter(r.task for r in found).values()) < 300


def test_the_comments_of_a_large_thread_meet_their_post_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "THREAD_ROWS", 100)
    first, later = dt.datetime(2024, 3, 8), dt.datetime(2024, 3, 9)
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    number = F.col("id")
    landings = spark.range(0, 2000, 1, 4).select(
        F.concat(F.lit("c"), number).alias("comment_id"), F.when(number % 10 == 0, F.concat(F.lit("t3_s"), number)).otherwise("t3_large").alias("link_id"),
        F.when(number % 2 == 0, F.lit(first)).otherwise(F.lit(later)).alias("fetched_at"))
    small = landings.where("link_id != 't3_large'").select(F.substring("link_id", 4, 9).alias("post_id"), F.lit(first).alias("fetched_at"),
                                                            F.lit("small").alias("title"), F.lit("").alias("selftext"), F.lit(True).alias("relevant"))
    posts = small.unionByName(spark.createDataFrame([("large", first, "old", "", True), ("large", later, "new", "", True)], ingest.POST_LANDINGS))
    before = {key: spark.conf.get(key) for key in off}
    tasks = []

    def watched(joined, key):
        tasks.extend(r[0] for r in joined.where("link_id = 't3_large'").select(F.spark_partition_id()).collect())
        return joined

    monkeypatch.setattr(ingest.records, "first_landing", watched)
    try:
        for key, value in off.items():
            spark.conf.set(key, value)
        found = {r.comment_id: r.submission_title for r in ingest.on_topic_landings(landings, posts).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {f"c{i}": "small" if i % 10 == 0 else "old" if i % 2 == 0 else "new" for i in range(2000)}
    assert len(tasks) == 1800 and max(Counter(tasks).values()) < 900
