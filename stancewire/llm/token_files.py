"""Writing a corpus as token ids in ORC files, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stancewire.llm.tokens import global_start, part_offsets, token_table

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every document and write the ids to ``path`` in ascending ``doc_id`` order.

    Files, stripes and rows follow ``doc_id``. Integer columns are run-length encoded by
    the format; row indexes and Bloom filters on ``doc_id`` let a reader of few documents
    skip stripes, and a full read splits at stripes. Only raw texts are shuffled, so a
    text is encoded once.

    Null texts count as empty, null ids come first, repeated rows are written as often as
    they occur, and an empty table gives an empty dataset. Other columns are ignored.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    token_table(ordered, tokenizer).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    written = spark.read.schema("doc_id long, part int, before long, n_tokens long, ids array<int>").orc(path)
    return written.select("doc_id", global_start(part_offsets(written)).alias("start"), "n_tokens", "ids")
