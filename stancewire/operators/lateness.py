"""Which records a streaming aggregation may drop as late, computed in batch.

The live job's watermark at a record is the greatest event time among the records logged no
later, minus the allowed delay: a running maximum in log order. It takes two passes over
the records in ranges of log time, and no task holds more than its range, even where very
many records share one log time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.time import HOUR
from ..sources.storage import stored


def _bounds(ranges: list) -> list[tuple]:
    """For each range: its number, last time, and the greatest event times before it and after it.

    After it, only records count that share its last log time.
    """
    found, before = [], None
    for i, own in enumerate(ranges):
        after = None
        for later in ranges[i + 1:]:
            if later.first != own.last:
                break
            after = max(x for x in (after, later.head.event) if x is not None)
        found.append((own._range, own.last, before, after))
        before = max(x for x in (before, own.most) if x is not None)
    return found


def mark_late(df: DataFrame, order_col: str, event_col: str, delay_seconds: float, window_seconds: int = HOUR) -> DataFrame:
    """Add ``watermark`` (epoch seconds) and ``late``: whether the row's window had closed by then.

    ``order_col`` is a timestamp, ``event_col`` epoch seconds, both without nulls; windows are
    ``window_seconds`` long. The watermark of a row includes the row itself, which makes no
    difference to a late one: another row must then have a later event time.
    """
    spark, at, event = df.sparkSession, F.col("_at"), F.col(event_col)
    # Dividing rows into ranges reads them twice, so what was worked out to get them is written first.
    ranged = stored(df, "log").withColumn("_at", F.unix_micros(order_col)).repartitionByRange("_at", F.xxhash64(*df.columns))
    rows = stored(ranged.withColumn("_range", F.spark_partition_id()), "log-ranges")
    ranges = rows.groupBy("_range").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max(event).alias("most"),
        F.max(F.struct((-at).alias("at"), event.alias("event"))).alias("head")).orderBy("_range").collect()  # a row per task
    bounds = spark.createDataFrame(_bounds(ranges), "_range int, _last long, _before double, _after double")
    running = F.max(event).over(Window.partitionBy("_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    seen = F.greatest(running, "_before", F.when(at == F.col("_last"), F.col("_after")))
    marked = rows.join(F.broadcast(bounds), "_range").withColumn("watermark", seen - F.lit(delay_seconds))
    window_end = (F.floor(event / window_seconds) + 1) * window_seconds
    return marked.withColumn("late", window_end <= F.col("watermark")).drop("_at", "_range", "_last", "_before", "_after")
