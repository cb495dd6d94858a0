"""Readers for landed tables, feeds and topic records, in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import COMMENT_FEED, POST_FEED, TABLES, TOPIC_RECORDS


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_feed(spark: SparkSession, path: str, kind: str, streaming: bool = False,
              fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan landed raw records of one kind (``comments`` or ``posts``), batch or stream.

    The schema is always declared; JSON-lines landings use ``fmt="json"``.
    """
    schema = {"comments": COMMENT_FEED, "posts": POST_FEED}[kind]
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)


def read_messages(spark: SparkSession, fmt: str, path: str | None = None,
                  options: dict | None = None, streaming: bool = False) -> DataFrame:
    """Read topic records as ``partition, offset, log_time, topic, value``.

    ``fmt="kafka"`` subscribes with the given options; earliest offsets and tolerance of lost
    data are the defaults. Pass ``maxOffsetsPerTrigger`` to bound a micro-batch and
    ``minPartitions`` to read a topic with few partitions in more tasks. ``fmt="parquet"`` reads a landed copy of the topic and
    ``fmt="text"`` a folder of JSON lines (one message per line, no offsets).
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("failOnDataLoss", "false")
        raw = reader.format("kafka").options(**options).load()
        return raw.selectExpr(
            "partition", "offset", "timestamp AS log_time", "topic",
            "CAST(value AS STRING) AS value",
        )
    if fmt == "parquet":
        return reader.schema(TOPIC_RECORDS).options(**options).parquet(path)
    if fmt == "text":
        return reader.options(**options).text(path).selectExpr(
            "CAST(NULL AS INT) AS partition", "CAST(NULL AS BIGINT) AS offset",
            "CAST(NULL AS TIMESTAMP) AS log_time", "CAST(NULL AS STRING) AS topic", "value",
        )
    raise ValueError(f"unknown message format {fmt!r}")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as a folder of files streams file by file (in modification order); one
    stored as a single file streams from its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent or ".")
