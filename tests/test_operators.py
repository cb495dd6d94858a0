"""Generic operators: rejects, event time, preview, tokens, scoring and publishing."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from stancewire.operators import classify, models, records, relevance
from stancewire.sources import sinks
from stancewire.sources.schemas import COMMENT_MESSAGE


def test_split_rejects_loses_nothing(spark):
    df = spark.createDataFrame([("a", "x", 1), (None, "x", 2), ("b", None, 3), (None, None, 4)],
                               "author string, body string, n int")
    valid, rejects = records.split_rejects(df, ["author", "body"])
    assert [r.n for r in valid.collect()] == [1]
    assert {r.n: r.reason for r in rejects.collect()} == {2: "missing_author", 3: "missing_body", 4: "missing_author"}


def test_extract_preview_shapes(spark):
    shapes = [
        ('{"images": [{"source": {"url": "https://img/x.jpg"}}]}', "https://img/x.jpg"),
        ('{"images": []}', None), ('{"images": "none"}', None), ('{"images": [{"source": {}}]}', None),
        ("{not json", None), ("", None), (None, None), ("[1]", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in shapes], "preview string")
    assert [r.preview for r in records.extract_preview(df).collect()] == [u for _, u in shapes]


def test_with_event_time_and_tokens(spark):
    df = spark.createDataFrame([(1704067200.5, "Al-Aqsa: talks")], "timestamp double, text string")
    row = relevance.tokenize_text(records.with_event_time(df), "text").first()
    assert row.event_time.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert row.tokens == ["al-aqsa", "talks"]


def test_decode_labels_operator(spark):
    df = spark.createDataFrame([([0.1, 0.9, 0.0],)], "logits array<double>")
    assert classify.decode_labels(df).first().label == "with palestine"


def test_mllib_scorer_logits_agree_with_labels(spark, small):
    from stancewire.sources.tables import read_table

    examples = read_table(spark, small, "stance_examples")
    scorer = models.MLlibScorer(models.train_classifier(examples))
    scored = classify.decode_labels(classify.score_prompts(examples, scorer), output="from_logits")
    labelled = scorer.predict(scored)
    assert labelled.where(F.col("from_logits") != F.col("label")).count() == 0


def test_publish_messages_keeps_nulls(spark, scratch):
    # A made-up comment message.
    row = (1.5, "c1", "body", None, "t5_a", "news", None, None, "title", "")
    df = spark.createDataFrame([row], COMMENT_MESSAGE)
    sinks.publish_messages(df, "comments", scratch)
    lines = [line for name in os.listdir(os.path.join(scratch, "comments")) if name.endswith(".txt")
             for line in open(os.path.join(scratch, "comments", name))]
    message = json.loads(lines[0])
    assert set(message) == set(COMMENT_MESSAGE.fieldNames()) and message["author"] is None
    back = spark.read.text(os.path.join(scratch, "comments")).select(
        F.from_json("value", COMMENT_MESSAGE).alias("m")).select("m.*")
    assert back.first() == df.first()


def test_publish_batch_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1.5, "c1", "b", "a", "t5_a", "news", 1, None, "t", "")], COMMENT_MESSAGE)
    assert sinks.publish_batch(df, scratch, 0)
    assert not sinks.publish_batch(df, scratch, 0)
    assert spark.read.text(scratch).count() == 1


def test_filter_communities_all_and_case(spark):
    df = spark.createDataFrame([("News",), ("news ",), ("NEWS",), ("other",)], "subreddit string")
    assert records.filter_communities(df, ["all"]).count() == 4
    assert [r.subreddit for r in records.filter_communities(df, ["news"]).collect()] == ["News", "NEWS"]
    names = spark.createDataFrame([("nEwS",)], "name string")
    assert records.filter_communities(df, names).count() == 2


def test_read_feed_batch_and_stream(spark, small, scratch):
    from stancewire.sources.tables import read_feed, read_table

    folder = os.path.join(scratch, "posts")
    read_table(spark, small, "post_feed").write.json(folder)
    batch = read_feed(spark, folder, "posts", fmt="json")
    assert batch.count() == read_table(spark, small, "post_feed").count()
    stream = read_feed(spark, folder, "posts", streaming=True, fmt="json", max_files_per_trigger=1)
    assert stream.isStreaming and stream.schema == batch.schema


def test_filter_relevant_keeps_whole_posts(spark):
    # Made-up posts.
    posts = spark.createDataFrame([("a", "Hamas statement", None, 1), ("b", "Weather report", "", 2)],
                                  "post_id string, title string, selftext string, ups int")
    kept = relevance.filter_relevant(posts).collect()
    assert [(r.post_id, r.ups) for r in kept] == [("a", 1)]
    assert relevance.filter_relevant(posts, stem_keywords=False).count() == 0
