"""Event time helpers. All flooring is done on epoch seconds, so results do not depend on
the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HOUR = 3600
DAY = 86400
YEAR_10000 = 253_402_300_800


def usable_seconds(epoch_seconds: Column) -> Column:
    """Epoch seconds between the years 0 and 9999; null for others, infinities and NaN."""
    seconds = epoch_seconds.cast("double")
    return F.when((seconds >= -62_167_219_200) & (seconds < YEAR_10000), epoch_seconds)


def event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds (double) as a timestamp, rounded to the nearest microsecond.

    The scaling is done in decimal, so a value such as 1709896702.6179864 keeps its
    microseconds (a double product would round it up). Unusable times are null.
    """
    micros = F.round(usable_seconds(epoch_seconds).cast("decimal(38,9)") * F.lit(1_000_000), 0)
    return F.timestamp_micros(micros.cast("long"))


def stream_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as a timestamp, rounded down, so that no time moves into the next window."""
    return F.timestamp_micros(F.floor(usable_seconds(epoch_seconds).cast("decimal(38,9)") * F.lit(1_000_000)).cast("long"))


def floor_seconds(epoch_seconds: Column, step: int) -> Column:
    """Epoch seconds floored to a multiple of ``step``, as a timestamp; null if unusable."""
    return F.timestamp_seconds(F.floor(usable_seconds(epoch_seconds) / F.lit(step)) * F.lit(step))


def hour_start(epoch_seconds: Column) -> Column:
    return floor_seconds(epoch_seconds, HOUR)


def day_start(epoch_seconds: Column) -> Column:
    return floor_seconds(epoch_seconds, DAY)


def ts_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def floor_timestamp(ts: Column, step: int) -> Column:
    """A timestamp floored to a multiple of ``step`` seconds since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(step * 1_000_000)) * F.lit(step))


def single_precision(epoch_seconds: Column) -> Column:
    """Epoch seconds rounded to the nearest 32-bit float (ties to even), back as a double.

    This is what a ``FloatType`` message field does to the event time.
    """
    return epoch_seconds.cast("float").cast("double")
