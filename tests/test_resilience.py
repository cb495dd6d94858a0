"""Single odd records, reruns and long community lists must not stop or distort a job."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stancewire.functions.json import preview_url
from stancewire.functions.porter import stem
from stancewire.functions.time import event_time, hour_start
from stancewire.operators import records
from stancewire.plans import jobs

TOPIC = "partition int, offset long, log_time timestamp, value string"


def test_absurd_times_are_rejected(spark):
    times = [1.7e15, 1e30, -1e30, "NaN", 1709896702.5]
    values = [json.dumps({"timestamp": t, "id": f"c{i}", "subreddit": "news", "body": "made up"}) for i, t in enumerate(times)]
    topic = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], TOPIC)
    valid, rejects = records.split_message_rejects(topic)
    assert [r.id for r in valid.collect()] == ["c4"]
    assert {(r.offset, r.reason) for r in rejects.collect()} == {(i, "missing_time") for i in range(4)}
    odd = spark.createDataFrame([(x,) for x in (1.7e15, 1e30, float("nan"), float("inf"))], "t double")
    assert odd.select(event_time(F.col("t")), hour_start(F.col("t"))).distinct().collect() == [(None, None)]


def test_long_runs_of_y_are_stemmed():
    assert stem("y" * 5000 + "ing")
    assert stem("happy") == "happi" and stem("sky") == "sky" and stem("enjoying") == "enjoi"


def test_reruns_leave_the_same_tables(spark, small, scratch):
    first = sorted(jobs.feed_counts_job(spark, small, f"{scratch}/run").collect())
    assert sorted(jobs.feed_counts_job(spark, small, f"{scratch}/run").collect()) == first and first
    posts = jobs.post_messages_job(spark, small, f"{scratch}/posts").count()
    assert jobs.post_messages_job(spark, small, f"{scratch}/posts").count() == posts > 0


def test_any_number_of_communities(spark):
    rows = spark.createDataFrame([("News",), ("other",), (None,)], "subreddit string")
    names = spark.range(20_000).select(F.concat(F.lit("c"), "id").alias("name")).union(spark.createDataFrame([("NEWS",)], "name string"))
    assert [r.subreddit for r in records.filter_communities(rows, names).collect()] == ["News"]


def test_mistyped_fields_are_null(spark):
    good = '"timestamp": 5, "subreddit": "news"'
    values = {  # made up for the test
        f'{{{good}, "id": 5, "body": "a"}}': (5.0, None, "a"),
        f'{{{good}, "id": "a", "body": {{"x": 1}}}}': (5.0, "a", None),
        f'{{{good}, "id": "a", "body": "say {{\\"id\\": 5}} twice"}}': (5.0, "a", 'say {"id": 5} twice'),
        '{"timestamp": "NaN", "id": null, "body": "n"}': (None, None, "n"),
        f'{{{good}, "id": "a", "body": "b"}} ': (5.0, "a", "b"),
        **{f'{{{good}, "id": "a", "body": "b"}}{end}': (None, None, None) for end in (" junk", "}", "]", ", {}", "] {}", "{}")},
        "[1]": (None, None, None), "": (None, None, None), None: (None, None, None),
    }
    topic = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], TOPIC)
    found = {r.offset: (r.timestamp, r.id, r.body) for r in records.decode_messages(topic).collect()}
    assert found == dict(enumerate(values.values()))


def test_only_a_string_is_a_preview_url(spark):
    first = '{"source": {"url": "http://a"}}'
    shapes = {f'{{"images": [{first}]}}': "http://a", f'{{"images": [{first}, 5]}}': "http://a",
              '{"images": [{"source": {"url": 5}}]}': None, f'{{"images": [{first}]}} junk': None,
              f'{{"images": {first}}}': None, '{"images": []}': None, f'[{first}]': None, "": None}
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(shapes)], "i int, preview string")
    assert {r[0]: r[1] for r in rows.select("i", preview_url(F.col("preview"))).collect()} == dict(enumerate(shapes.values()))
