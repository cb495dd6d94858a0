"""Tables on shared storage that appear in one step, and logs written batch by batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import scratch_path

FOLD_AFTER = 50  # batches of a log that are read one by one before they are written together
BUCKETS = 16  # of a new log with a key
BUCKET_ROWS = 1_000_000  # a log whose buckets hold more gets further buckets when it is folded


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> bool:
    """Write a table to a new folder in one step; leave a folder that is already there.

    The rows go to a hidden folder beside it, which is then renamed, so a job that stops half
    way leaves nothing at ``path`` and its rerun writes everything. Returns whether it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.partitionBy(partition_by) if partition_by else writer).save(staging)
    fs, source = _fs(spark, staging)
    _, final = _fs(spark, path)
    fs.mkdirs(final.getParent())
    if not fs.rename(source, final):
        raise IOError(f"could not move the written rows to {path}")
    return True


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all nodes share, and read it back from there."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def claim_target(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Tie an output folder to the checkpoint that numbers its batches, or refuse another one.

    A new checkpoint numbers batches from 0 again, and they would be taken for those already
    written. Both folders therefore get the same random name when a job first runs.
    """
    def name_in(folder: str) -> str | None:
        path = f"{folder.rstrip('/')}/_pair"
        return spark.read.text(path).first()[0] if path_exists(spark, path) else None

    own, known = name_in(checkpoint), name_in(target)
    unnamed = known is None and any("=" in name for name in folder_names(spark, target))
    if unnamed or known is not None and known != own:
        raise ValueError(f"{target} was not written with the checkpoint {checkpoint}: use its own, or a new output folder")
    if known is None:
        name = spark.range(0, 1, 1, 1).select(F.lit(own or uuid.uuid4().hex).alias("value"))
        for folder in (checkpoint, target):
            write_once(name, f"{folder.rstrip('/')}/_pair", "text")


class BatchLog:
    """A table that grows by numbered batches and is folded from time to time.

    Every batch is a folder, written in one step; writing its number again changes nothing.
    When ``FOLD_AFTER`` batches have gathered, the next one first writes all earlier rows as
    the beginning of a new generation. Readers turn to it once it is complete. The old one
    stays for readers still at work; nothing reads it later, and it can be cleared by age.

    With a ``key``, rows lie in buckets by its hash, and ``read`` opens only the buckets of
    the keys it is given. Their number grows with the log at each folding, so that what a
    batch reads follows its keys and not the log's history. ``shrink`` says which rows
    folding keeps (default: all different ones).
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str | None = None,
                 shrink: Callable[[DataFrame], DataFrame] = DataFrame.distinct) -> None:
        self.spark, self.path, self.key, self.shrink = spark, path.rstrip("/"), key, shrink
        self.columns = schema.fieldNames()
        places = [T.StructField("batch_id", T.LongType())] + [T.StructField("bucket", T.IntegerType())] * bool(key)
        self.schema = T.StructType(schema.fields + places)

    def _batches(self, folder: str) -> list[int]:
        return sorted(int(name[9:]) for name in folder_names(self.spark, folder) if name.startswith("batch_id="))

    def generation(self) -> tuple[int, int, str, list[int]]:
        """The current generation: its number, buckets, folder and batches."""
        found = [tuple(map(int, name[11:].split("-"))) for name in folder_names(self.spark, self.path) if name.startswith("generation=")]
        for number, buckets in sorted(found, reverse=True):
            folder = f"{self.path}/generation={number}-{buckets}"
            batches = self._batches(folder)
            if batches:  # else its first rows are still being written
                return number, buckets, folder, batches
        return 0, BUCKETS, f"{self.path}/generation=0-{BUCKETS}", []

    def is_empty(self) -> bool:
        """Whether no batch has been written yet."""
        return not self.generation()[3]

    def _write(self, rows: DataFrame, folder: str, batch_id: int, buckets: int) -> None:
        rows = rows.select(*self.columns)
        if self.key:
            # Rebalancing writes a large bucket in several tasks, and small ones together.
            rows = rows.withColumn("bucket", bucket_of(F.col(self.key), buckets)).hint("rebalance", F.col("bucket"))
        write_once(rows, f"{folder}/batch_id={batch_id}", partition_by="bucket" if self.key else None)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, unless it is there."""
        number, buckets, folder, batches = self.generation()
        earlier = [b for b in batches if b < batch_id]
        if len(earlier) > FOLD_AFTER:
            kept = self.shrink(self.read(before=batch_id))
            if self.key:
                buckets = max(buckets, kept.count() // BUCKET_ROWS)
            folder = f"{self.path}/generation={number + 1}-{buckets}"
            self._write(kept, folder, earlier[-1], buckets)
        self._write(rows, folder, batch_id, buckets)

    def read(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those ``before`` a number, with their ``batch_id``.

        With ``keys``, a table of one column, only rows that have one of them.
        """
        _, buckets, folder, batches = self.generation()
        paths = [f"{folder}/batch_id={b}" for b in batches if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(*self.columns, "batch_id")
        rows = self.spark.read.schema(self.schema).option("basePath", folder).parquet(*paths)
        if keys is not None:
            wanted = keys.select(F.col(keys.columns[0]).alias("_wanted")).distinct()
            places = wanted.select(bucket_of(F.col("_wanted"), buckets).alias("bucket")).distinct().collect()
            rows = rows.where(F.col("bucket").isin([r.bucket for r in places])).join(
                wanted, F.col(self.key) == F.col("_wanted"), "left_semi")
        return rows.select(*self.columns, "batch_id")


def bucket_of(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class DayTable:
    """A table by UTC day of which single days can be replaced, all in one step.

    Every change is a folder of its own with the days it replaces. Readers take each day
    from the newest change that has it, so they see all of a change or nothing of it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str) -> None:
        self.spark, self.path, self.columns, self.time = spark, path.rstrip("/"), schema.fieldNames(), time
        self.schema = T.StructType([*schema.fields, T.StructField("change", T.IntegerType()), T.StructField("day", T.StringType())])

    def _changes(self) -> list[int]:
        return sorted(int(name[7:]) for name in folder_names(self.spark, self.path) if name.startswith("change="))

    def read(self) -> DataFrame:
        """The current rows, with their ``day``."""
        newest = {}
        for change in self._changes():
            for name in folder_names(self.spark, f"{self.path}/change={change}"):
                if name.startswith("day="):
                    newest[name] = f"{self.path}/change={change}/{name}"
        rows = (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*newest.values()) if newest
                else self.spark.createDataFrame([], self.schema))
        return rows.drop("change")

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of the days that they have."""
        change = max(self._changes(), default=-1) + 1
        day = F.date_format(self.time, "yyyy-MM-dd").alias("day")
        write_once(rows.select(*self.columns, day).repartition("day", F.pmod(F.xxhash64(*self.columns), F.lit(8))),
                   f"{self.path}/change={change}", partition_by="day")
