"""The streaming jobs run to completion over the landed tables (``availableNow``).

Each run gets fresh sink and checkpoint folders under the session's shared checkpoint
folder; the returned DataFrame is the sink's content after the stream drained.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import records
from ..operators.models import load_scorer
from ..session import scratch_path
from ..sources.schemas import COMMENT_MESSAGE, POST_MESSAGE
from ..sources.sinks import read_upserts
from ..sources.tables import read_messages, read_table, stream_table
from ..streaming import counts, ingest
from . import feed
from .models import fit_stance_model


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    return records.tracked_names(read_table(spark, root, "communities"))


def stance_counts_stream(spark: SparkSession, root: str, trigger: str = "availableNow",
                         max_files_per_trigger: int | None = None, scorer=None) -> DataFrame:
    """The live job over the landed topic: hourly counts upserted per micro-batch."""
    run = scratch_path(spark, "stance-counts")
    source = stream_table(spark, root, "comment_messages", max_files_per_trigger)
    queries = counts.run_stance_counts(source, f"{run}/sink",
                                       f"{run}/checkpoint", trigger=trigger, rejects=f"{run}/rejects",
                                       scorer=scorer)
    counts.drain(queries)
    return read_upserts(spark, f"{run}/sink")


def stance_counts_stream_with_trained_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The live job labelling with a saved classifier: the one at ``model_path``, or one
    fitted on the annotated examples and saved before the stream starts."""
    if model_path is None:
        model_path = scratch_path(spark, "stance-model")
        fit_stance_model(spark, root, model_path)
    return stance_counts_stream(spark, root, scorer=load_scorer(model_path))


def _ingest(spark: SparkSession, root: str, run: str, comments: bool = True) -> None:
    names, started = _tracked(spark, root), dt.datetime.now(dt.timezone.utc)
    post_q = ingest.run_post_ingest(stream_table(spark, root, "post_feed"), f"{run}/out",
                                    f"{run}/checkpoint", names)
    counts.drain([post_q])
    if comments:
        comment_q = ingest.run_comment_ingest(stream_table(spark, root, "comment_feed"), f"{run}/out",
                                              f"{run}/checkpoint", names, posts_until=started)
        counts.drain([comment_q])


def ingest_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Post messages published by the streaming post ingestion, one per post id."""
    run = scratch_path(spark, "post-ingest")
    _ingest(spark, root, run, comments=False)
    return ingest.read_published(spark, f"{run}/out", "posts", POST_MESSAGE)


def ingest_comment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Comment messages published by the streaming comment ingestion, one per comment id."""
    run = scratch_path(spark, "comment-ingest")
    _ingest(spark, root, run)
    return ingest.read_published(spark, f"{run}/out", "comments", COMMENT_MESSAGE)


def publish_missed_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Comment messages that continuous ingestion passed over, published after it.

    It judges a comment by what had landed before, so it misses those whose post, author or
    text came later. ``out`` is the folder of such an ingestion; by default the landed feeds
    are first ingested into a new one.
    """
    if out is None:
        run = scratch_path(spark, "missed-comments")
        _ingest(spark, root, run)
        out = f"{run}/out"
    ingest.publish_missed(feed.ingest_comment_feed(spark, root), out)
    return ingest.read_published(spark, out, "missed_comments", COMMENT_MESSAGE)


def stance_counts_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole system as streams: feeds in, published comments labelled, counts upserted."""
    run = scratch_path(spark, "feed-stream")
    _ingest(spark, root, run)
    # Published messages are valid by construction, so this run needs no quarantine query.
    published = read_messages(spark, "text", f"{run}/out/comments/batch_id=*", streaming=True)
    queries = counts.run_stance_counts(published, f"{run}/sink", f"{run}/checkpoint/counts",
                                       trigger="availableNow")
    counts.drain(queries)
    return read_upserts(spark, f"{run}/sink")
