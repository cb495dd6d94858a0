"""Continuous ingestion: landed feeds in, post and comment messages published once.

Post landings are logged with their topic relevance (decided once per landing). Comment
landings are judged against the logs as of their own landing time: the thread's latest post
landing at or before the comment landing decides relevance and supplies the thread fields,
and the parent's latest landing at or before it supplies the parent text. A comment landing
is held until the post feed has been read past its landing time, so comments may arrive
before their posts. Each comment or post id is published once, at its first accepted
landing; an id log written with every batch keeps later landings from publishing again.

A batch reads the logs only where its own ids are, so its cost does not grow with what has
landed before. Every write is keyed by batch id, and the time up to which a batch judges comments is fixed
before it publishes, so a batch that runs again after a stop publishes and logs the same
rows. Given landings in landing order, the published messages do not depend on how the
streams are cut into micro-batches or on which of them runs ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_KEYWORDS
from ..functions.text import tokens
from ..operators import records, relevance
from ..sources.schemas import COMMENT_FEED
from ..sources.sinks import publish_batch
from ..sources.storage import BatchLog, claim_target, folder_names, path_exists, write_once
from .counts import _trigger


def _under(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


COMMENT_BODIES = T.StructType().add("comment_id", "string").add("fetched_at", "timestamp").add("body", "string")
POST_LANDINGS = (T.StructType().add("post_id", "string").add("fetched_at", "timestamp").add("title", "string")
                 .add("selftext", "string").add("relevant", "boolean"))
IDS = T.StructType().add("id", "string")
THREAD_ROWS = 20_000  # landings of one thread that a task joins with its post; larger threads are divided


def post_log(spark: SparkSession, out: str) -> BatchLog:
    """Every post landing so far with its relevance, in buckets by post."""
    return BatchLog(spark, _under(out, "post_log"), POST_LANDINGS, "post_id")


def comment_log(spark: SparkSession, out: str) -> BatchLog:
    """The text of every comment landing so far, in buckets by comment."""
    return BatchLog(spark, _under(out, "comment_log"), COMMENT_BODIES, "comment_id")


def published_ids(spark: SparkSession, out: str, kind: str) -> BatchLog:
    """Ids of the ``posts``, ``comments`` or ``missed_comments`` published so far, in buckets."""
    return BatchLog(spark, _under(out, f"{kind}_ids"), IDS, "id")


def not_published(rows: DataFrame, key: str, log: BatchLog, batch_id: int | None = None) -> DataFrame:
    """Rows whose ``key`` no earlier batch (or none at all) has published."""
    if log.is_empty():
        return rows
    done = log.read(rows.select(key), before=batch_id).select(F.col("id").alias(key))
    return rows.join(done, key, "left_anti")


def post_landing_log(posts: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Post landings with the relevance of each landing's own title and text."""
    flags = relevance.match_keywords(posts.select("post_id", "fetched_at", "title", "selftext"),
                                     keywords, keys=("post_id", "fetched_at"), find=tokens)
    landings = posts.select("post_id", "fetched_at", "title", "selftext").dropDuplicates(["post_id", "fetched_at"])
    return landings.join(flags.select("post_id", "fetched_at", "relevant"), ["post_id", "fetched_at"])


def first_accepted_posts(posts: DataFrame, names) -> DataFrame:
    """Per post id, its first landing with a tracked community and an author."""
    passing = records.filter_communities(posts, names).where(F.col("author").isNotNull())
    return records.first_landing(passing, "post_id")


def _with_end(log: DataFrame, key: str) -> DataFrame:
    """Add ``_end``, the time of the same key's next landing: a landing holds until then."""
    return log.withColumn("_end", F.lead("fetched_at").over(Window.partitionBy(key).orderBy("fetched_at")))


def _holding(log: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The log's landings with the times between which each holds, and ``columns`` renamed."""
    return _with_end(log, key).select(F.col(key).alias("_key"), F.col("fetched_at").alias("_start"), "_end",
                                      *[F.col(c).alias(name) for c, name in columns.items()])


def _holds(key) -> Column:
    return ((F.col("_key") == key) & (F.col("_start") <= F.col("fetched_at"))
            & (F.col("_end").isNull() | (F.col("fetched_at") < F.col("_end"))))


def _with_parts(rows: DataFrame, thread: Column, large: DataFrame) -> DataFrame:
    """Add ``_parts``, into how many parts the row's thread is divided."""
    found = rows.join(F.broadcast(large), thread == F.col("_large"), "left")
    return found.withColumn("_parts", F.coalesce("_parts", F.lit(1))).drop("_large")


def on_topic_landings(landings: DataFrame, posts: DataFrame) -> DataFrame:
    """Per comment id its first landing in a thread that was on the topic then, with the thread's text.

    ``posts``: ``post_id, fetched_at, title, selftext, relevant`` of every landing of the
    threads' posts. Each holds until the next one of its id, so a comment meets one landing
    of its post, however often that was fetched.

    One thread can hold a tenth of all comments, which would meet in one task. Large threads
    are therefore divided, and each part meets a copy of the post. There is at most one of
    them for ``THREAD_ROWS`` landings, so every task gets their list.
    """
    threads = _holding(posts, "post_id", {"title": "submission_title", "selftext": "submission_text", "relevant": "_relevant"})
    thread = records.thread_id(F.col("link_id"))
    large = landings.groupBy(thread.alias("_large")).agg(F.ceil(F.count("*") / THREAD_ROWS).alias("_parts")).where("_parts > 1")
    dealt = _with_parts(landings, thread, large).withColumn("_part", F.pmod(F.xxhash64("comment_id", "fetched_at"), "_parts"))
    copies = _with_parts(threads.where("_relevant"), F.col("_key"), large).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    joined = dealt.drop("_parts").join(copies, _holds(thread) & (F.col("_part") == F.col("_copy")))
    return records.first_landing(joined.select(*landings.columns, "submission_title", "submission_text"), "comment_id")


def with_parent_text(landings: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``parent_content``, the parent's text as it was when the reply landed.

    Comments that answer the post itself stay out of the join: without a parent's id, all of
    them would meet in one task.
    """
    parents, parent = _holding(comments, "comment_id", {"body": "parent_content"}), records.parent_comment_id(F.col("parent_id"))
    replies = landings.where(parent.isNotNull()).join(parents, _holds(parent), "left").drop("_key", "_start", "_end")
    return replies.unionByName(landings.where(parent.isNull()).withColumn("parent_content", F.lit(None).cast("string")))


def ingest_post_batch(batch: DataFrame, batch_id: int, out: str, names, keywords) -> None:
    """Log one micro-batch of post landings and publish newly accepted posts."""
    spark = batch.sparkSession
    # Comment ingestion may be reading the log, so a batch appears in one step and stays.
    post_log(spark, out).append(post_landing_log(batch, keywords), batch_id)
    newest = batch.agg(F.unix_micros(F.max("fetched_at")).alias("until"))
    before = _until(spark, _under(out, "post_progress"), batch_id - 1)
    write_once(newest.select(F.greatest("until", F.lit(before).cast("long")).alias("until")), _under(out, f"post_progress/batch_id={batch_id}"))
    done = published_ids(spark, out, "posts")
    first = not_published(first_accepted_posts(batch, names), "post_id", done, batch_id).persist()
    publish_batch(records.shape_submissions(first), _under(out, "posts"), batch_id)
    done.append(first.select(F.col("post_id").alias("id")), batch_id)
    first.unpersist()


def _until(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The time, in microseconds, that a batch of a feed has written down as reached."""
    mine = f"{path}/batch_id={batch_id}"
    return spark.read.schema("until long").parquet(mine).first()[0] if path_exists(spark, mine) else None


def _judged_until(spark: SparkSession, out: str, batch_id: int, posts_until: dt.datetime | None) -> int | None:
    """Comments that landed earlier than this are judged now; null while no post has been read.

    The answer is written down with the first attempt at a batch, and any further attempt
    gets the same.
    """
    path, posts = _under(out, "comment_progress"), _under(out, "post_progress")
    if posts_until is not None:
        now = int(posts_until.timestamp() * 1_000_000)
    else:
        now = _until(spark, posts, max((int(n[9:]) for n in folder_names(spark, posts) if n.startswith("batch_id=")), default=-1))
    now = max((t for t in (_until(spark, path, batch_id - 1), now) if t is not None), default=None)
    write_once(spark.range(0, 1, 1, 1).select(F.lit(now).cast("long").alias("until")), f"{path}/batch_id={batch_id}")
    return _until(spark, path, batch_id)


def ingest_comment_batch(batch: DataFrame, batch_id: int, out: str, names,
                         posts_until: dt.datetime | None = None) -> None:
    """Log one micro-batch of comment landings and publish newly accepted comments.

    Judges the landings of this batch, and those the last one held, that are older than the
    newest logged post landing or than ``posts_until``; the others stay held. Of the logs it
    reads the buckets of its own posts, parents and ids.
    """
    spark = batch.sparkSession
    bodies = comment_log(spark, out)
    bodies.append(batch, batch_id)
    until = _judged_until(spark, out, batch_id, posts_until)
    complete = records.filter_communities(batch, names).where("author is not null and body is not null")
    waiting = complete.select(*COMMENT_FEED.fieldNames()).dropDuplicates(["comment_id", "fetched_at"])
    held = _under(out, f"held_comments/batch_id={batch_id - 1}")
    if path_exists(spark, held):
        waiting = waiting.unionByName(spark.read.schema(COMMENT_FEED).parquet(held))
    due = F.col("fetched_at") < F.timestamp_micros(F.lit(until).cast("long"))
    write_once(waiting.where(~F.coalesce(due, F.lit(False))), _under(out, f"held_comments/batch_id={batch_id}"))
    if until is None:
        return
    judged = waiting.where(due).persist()
    threads = post_log(spark, out).read(judged.select(records.thread_id(F.col("link_id"))))
    done = published_ids(spark, out, "comments")
    new = not_published(on_topic_landings(judged, threads), "comment_id", done, batch_id)
    accepted = not_published(new, "comment_id", published_ids(spark, out, "missed_comments")).persist()
    parents = bodies.read(accepted.select(records.parent_comment_id(F.col("parent_id"))), before=batch_id + 1)
    publish_batch(records.shape_comments(with_parent_text(accepted, parents)), _under(out, "comments"), batch_id)
    done.append(accepted.select(F.col("comment_id").alias("id")), batch_id)
    accepted.unpersist()
    judged.unpersist()


def publish_missed(messages: DataFrame, out: str) -> None:
    """Publish those comment ``messages`` whose ids the ingestion into ``out`` has not published.

    They become a batch of ``out/missed_comments``, and neither a later run nor the continuous
    ingestion publishes them again. What counts as published are the messages themselves, so
    a run that was stopped half way is simply repeated. Run it while no ingestion is at work.
    """
    spark, target = messages.sparkSession, _under(out, "missed_comments")
    log, batches = published_ids(spark, out, "missed_comments"), len(folder_names(spark, target))

    def note(batch_id: int) -> None:
        log.append(read_published(spark, target, f"batch_id={batch_id}", IDS), batch_id)

    if batches:
        note(batches - 1)  # does nothing unless the last run stopped before it
    done = [read_published(spark, out, kind, IDS) for kind in ("comments", "missed_comments")]
    publish_batch(messages.join(done[0].unionByName(done[1]), "id", "left_anti").select(*messages.columns), target, batches)
    note(batches)


def run_post_ingest(post_stream: DataFrame, out: str, checkpoint: str, names,
                    keywords=DEFAULT_KEYWORDS, trigger: str = "availableNow") -> StreamingQuery:
    """Start post ingestion: post landing log and published post messages under ``out``."""
    claim_target(post_stream.sparkSession, _under(out, "post_log"), _under(checkpoint, "posts"))
    writer = (post_stream.writeStream
              .foreachBatch(lambda df, bid: ingest_post_batch(df, bid, out, names, keywords))
              .option("checkpointLocation", _under(checkpoint, "posts")))
    return _trigger(writer, trigger).start()


def run_comment_ingest(comment_stream: DataFrame, out: str, checkpoint: str, names,
                       trigger: str = "availableNow", posts_until: dt.datetime | None = None) -> StreamingQuery:
    """Start comment ingestion, beside post ingestion into the same ``out`` or after it.

    Comments wait for the post log to pass their landing time, and are then published with
    the next micro-batch of comments. After a drained post feed nothing more would pass the
    last comments: ``posts_until``, a time with its zone, says that every post landed before
    it has been read.
    """
    claim_target(comment_stream.sparkSession, _under(out, "comment_log"), _under(checkpoint, "comments"))
    writer = (comment_stream.writeStream
              .foreachBatch(lambda df, bid: ingest_comment_batch(df, bid, out, names, posts_until))
              .option("checkpointLocation", _under(checkpoint, "comments")))
    return _trigger(writer, trigger).start()


def read_published(spark: SparkSession, out: str, kind: str, schema) -> DataFrame:
    """Published messages of one kind (``posts`` or ``comments``), parsed back."""
    path = _under(out, kind)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    text = spark.read.text(path)
    parsed = text.select(F.from_json("value", schema).alias("m"))
    return parsed.select("m.*")


def main(argv=None) -> None:
    """Run post and comment ingestion from landed feed folders.

    python -m stancewire.streaming.ingest --posts P --comments C --communities T \\
        --out O --checkpoint K [--trigger availableNow]

    A drained run reads all posts first, then all comments. With a processing-time trigger
    both streams keep running until stopped, and comments wait for their posts.
    """
    import argparse

    from ..session import build_session
    from ..sources.tables import read_feed

    parser = argparse.ArgumentParser(prog="stancewire.streaming.ingest")
    parser.add_argument("--posts", required=True, help="folder of landed posts")
    parser.add_argument("--comments", required=True, help="folder of landed comments")
    parser.add_argument("--communities", required=True, help="community table (Parquet)")
    parser.add_argument("--format", default="parquet", help="format of the landed feeds")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default="availableNow")
    args = parser.parse_args(argv)
    spark = build_session()
    communities = spark.read.parquet(args.communities)
    names = records.tracked_names(communities)
    posts = read_feed(spark, args.posts, "posts", streaming=True, fmt=args.format)
    comments = read_feed(spark, args.comments, "comments", streaming=True, fmt=args.format)
    drained = args.trigger in ("availableNow", "once")
    started = dt.datetime.now(dt.timezone.utc)
    post_q = run_post_ingest(posts, args.out, args.checkpoint, names, trigger=args.trigger)
    if drained:
        post_q.awaitTermination()
    comment_q = run_comment_ingest(comments, args.out, args.checkpoint, names, trigger=args.trigger,
                                   posts_until=started if drained else None)
    if drained:
        comment_q.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
