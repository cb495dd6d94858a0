"""Properties: decoding undoes publishing, results do not depend on partitioning, thread
joins never multiply rows, and quarantine loses nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from stancewire.operators import records
from stancewire.operators.aggregate import hourly_stance_counts
from stancewire.operators.classify import label_comments
from stancewire.plans import feed, topic
from stancewire.sources.schemas import COMMENT_MESSAGE
from stancewire.sources.sinks import to_json_messages

# Made-up message texts: any Unicode, including quotes, escapes and control characters.
texts = st.one_of(st.none(), st.text(max_size=40))
messages = st.lists(st.tuples(st.floats(min_value=0, max_value=2e9, allow_nan=False), st.text(min_size=1, max_size=8),
                              texts, texts, st.text(max_size=8), st.text(min_size=1, max_size=8),
                              st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), texts, texts, texts),
                    min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=messages)
def test_decode_undoes_publish(spark, rows):
    df = spark.createDataFrame(rows, COMMENT_MESSAGE)
    published = to_json_messages(df).select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                             "value")
    decoded = records.decode_messages(published).drop("partition", "offset", "_is_object")
    assert decoded.exceptAll(df).count() == 0 and df.exceptAll(decoded).count() == 0


def test_counts_do_not_depend_on_partitioning(spark, medium):
    valid = topic.valid_messages(spark, medium)
    one = hourly_stance_counts(label_comments(valid.repartition(1)))
    many = hourly_stance_counts(label_comments(valid.repartition(13, "id")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_thread_joins_never_multiply_rows(spark, medium):
    ingested = feed.ingest_comment_feed(spark, medium)
    assert ingested.count() == ingested.select("id").distinct().count()
    parents = feed.attach_parent_body(spark, medium)
    assert parents.count() == feed.merge_comment_archive(spark, medium).count()


def test_quarantine_loses_no_record(spark, medium):
    valid, rejects = records.split_message_rejects(topic.topic_records(spark, medium))
    total = topic.topic_records(spark, medium).count()
    assert valid.count() + rejects.count() == total
    assert valid.select("partition", "offset").intersect(rejects.select("partition", "offset")).count() == 0
