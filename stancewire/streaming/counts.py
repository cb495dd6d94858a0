"""The live job: comment topic in, hourly stance counts upserted out.

Records are decoded and checked as in batch, labelled on the executors, and aggregated per
1-hour event-time window, community and label under a 15-minute watermark in update mode.
Each micro-batch's changed totals are upserted by batch id, so a replayed batch cannot count
twice. Invalid records go to a quarantine table by a second query on the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import TRIGGER_INTERVAL, WATERMARK_DELAY, WINDOW_DURATION
from ..functions.time import stream_time
from ..operators import records
from ..operators.classify import label_comments
from ..sources.sinks import upsert_counts
from ..sources.storage import claim_target, path_exists, write_once


def bound_lateness(df: DataFrame, delay: str = WATERMARK_DELAY, time_col: str = "event_time") -> DataFrame:
    """Watermark at the greatest event time seen minus ``delay``."""
    return df.withWatermark(time_col, delay)


def tumbling_window(time_col: str = "event_time", duration: str = WINDOW_DURATION):
    """Epoch-aligned, half-open windows of ``duration`` over ``time_col``."""
    return F.window(time_col, duration)


def stream_stance_counts(labelled: DataFrame, delay: str = WATERMARK_DELAY,
                         duration: str = WINDOW_DURATION) -> DataFrame:
    """Stateful hourly counts of labelled messages; emits changed groups per micro-batch."""
    timed = labelled.withColumn("event_time", stream_time(F.col("timestamp")))
    agg = (bound_lateness(timed, delay)
           .groupBy(tumbling_window("event_time", duration), "subreddit", "label")
           .agg(F.count("id").alias("comments_count"), F.sum("ups").cast("bigint").alias("total_ups")))
    return agg.select(F.col("window.start").alias("date"), "subreddit", "label",
                      "comments_count", "total_ups")


def with_late_rows(counts: DataFrame, valid: DataFrame) -> DataFrame:
    """The changed totals of each batch together with the messages that it read (``is_message``).

    Both come from one query and hence from the same batches, which makes it certain which
    messages the aggregation dropped.
    """
    messages = valid.select("partition", "offset", "id", "subreddit", stream_time(F.col("timestamp")).alias("event_time"),
                            F.lit(True).alias("is_message"))
    return counts.withColumn("is_message", F.lit(False)).unionByName(messages, allowMissingColumns=True)


def write_late_rows(messages: DataFrame, batch_id: int, target: str, delay: str) -> None:
    """Write the messages of a batch whose window had closed when it began.

    The aggregation drops a row by the watermark of the batch before, which the events up to
    the one before that have set. Each batch writes down the watermark that it leaves.
    """
    spark, progress = messages.sparkSession, f"{target.rstrip('/')}/_watermarks"

    def left_by(batch: int):
        path = f"{progress}/batch_id={batch}"
        return spark.read.schema("watermark timestamp").parquet(path).first()[0] if path_exists(spark, path) else None

    next_one = F.greatest(F.max("event_time") - F.expr(f"INTERVAL {delay}"), F.lit(left_by(batch_id - 1)).cast("timestamp"))
    write_once(messages.agg(next_one.alias("watermark")), f"{progress}/batch_id={batch_id}")
    closed = left_by(batch_id - 2)
    if closed is not None:
        end = F.window("event_time", WINDOW_DURATION).end
        late = messages.withColumn("window_end", end).where(F.col("window_end") <= F.lit(closed))
        write_once(late.select("partition", "offset", "id", "subreddit", "event_time", F.lit(closed).alias("watermark")),
                   f"{target.rstrip('/')}/batch_id={batch_id}")


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def run_stance_counts(records_stream: DataFrame, sink: str, checkpoint: str,
                      trigger: str = TRIGGER_INTERVAL, rejects: str | None = None,
                      scorer=None, sink_format: str = "parquet", sink_options: dict | None = None,
                      delay: str = WATERMARK_DELAY, late: str | None = None) -> list[StreamingQuery]:
    """Start the live job on a stream of topic records; returns the running queries.

    ``checkpoint`` must be on storage every node reaches; offsets, state and the sink's
    batch ids resume from it. ``trigger`` is a processing-time interval or
    ``"availableNow"`` to drain what is there and stop. ``scorer`` labels the messages
    (default: the lexicon); pass a loaded model, which the stream applies and never fits.
    A file sink belongs to its checkpoint, and one written with another is refused. The
    messages that are dropped because they come too late are listed in the folder ``late``.
    """
    if sink_format == "parquet":
        claim_target(records_stream.sparkSession, sink, checkpoint)
    valid, bad = records.split_message_rejects(records_stream)
    counts = stream_stance_counts(label_comments(valid, scorer), delay)

    def write(df: DataFrame, batch_id: int) -> None:
        if late:
            df = df.persist()
            write_late_rows(df.where("is_message"), batch_id, late, delay)
        upsert_counts(df.where("not is_message") if late else df, batch_id, sink, sink_format, sink_options)
        if late:
            df.unpersist()

    writer = ((with_late_rows(counts, valid) if late else counts).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/counts"))
    started = [_trigger(writer, trigger).start()]
    if rejects:
        qwriter = (bad.writeStream.outputMode("append").format("parquet")
                   .option("checkpointLocation", f"{checkpoint.rstrip('/')}/rejects"))
        started.append(_trigger(qwriter, trigger).start(rejects))
    return started


def run_pipeline(source: DataFrame, sink: str, checkpoint: str, trigger: str = TRIGGER_INTERVAL,
                 **options) -> list[StreamingQuery]:
    """The live job end to end: topic records in, hourly totals upserted (see run_stance_counts)."""
    return run_stance_counts(source, sink, checkpoint, trigger=trigger, **options)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def main(argv=None) -> None:
    """Run the live job until stopped (or drain with ``--trigger availableNow``).

    python -m stancewire.streaming.counts --format kafka \\
        --option kafka.bootstrap.servers=host:9092 --option subscribe=comments \\
        --sink s3://bucket/hourly --checkpoint s3://bucket/ckpt/hourly --rejects s3://bucket/rejects \\
        [--model s3://bucket/models/stance]

    With ``--sink-format cassandra --sink-option keyspace=K --sink-option table=T`` the totals
    go to a keyed table there instead.
    """
    import argparse

    from ..operators.models import load_scorer
    from ..session import build_session
    from ..sources.tables import read_messages

    parser = argparse.ArgumentParser(prog="stancewire.streaming.counts")
    parser.add_argument("--format", choices=["kafka", "parquet", "text"], default="kafka")
    parser.add_argument("--source", help="folder of topic records (parquet or text formats)")
    parser.add_argument("--option", action="append", default=[], help="source option key=value")
    parser.add_argument("--sink", help="folder of the hourly table (parquet sinks)")
    parser.add_argument("--sink-format", choices=["parquet", "cassandra"], default="parquet")
    parser.add_argument("--sink-option", action="append", default=[], help="sink option key=value")
    parser.add_argument("--model", help="folder of a saved stance classifier (default: the lexicon)")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--rejects", help="folder for invalid records")
    parser.add_argument("--late", help="folder for messages dropped as late")
    parser.add_argument("--trigger", default=TRIGGER_INTERVAL)
    args = parser.parse_args(argv)
    if args.sink_format == "parquet" and not args.sink:
        parser.error("a parquet sink needs --sink")
    options, sink_options = (dict(item.split("=", 1) for item in x) for x in (args.option, args.sink_option))
    spark = build_session()
    records_stream = read_messages(spark, args.format, args.source, options, streaming=True)
    queries = run_stance_counts(records_stream, args.sink, args.checkpoint, trigger=args.trigger, rejects=args.rejects, late=args.late,
                                scorer=load_scorer(args.model) if args.model else None,
                                sink_format=args.sink_format, sink_options=sink_options)
    if args.trigger in ("availableNow", "once"):
        drain(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
