"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.storage import keep
from stancewire.llm.tokens import global_start, part_offsets, release_encoder, token_table

PIECES = "doc_id long, start long, length long, ids {}, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer: str | None = None,
                   as_bytes: bool = False) -> DataFrame:
    """Concatenate all documents and cut the result every ``length`` tokens.

    The first pass encodes each text once, writes the ids to shared storage and totals them
    by partition; prefix sums over those totals place every document in one long row of
    tokens. The second pass cuts documents where a sequence ends, so each boundary makes
    two pieces. Only the last sequence can be short.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids``, ``doc_tokens`` (the document's ids with its end), ``sequence_id`` and
    ``offset`` within the sequence. ``as_bytes`` gives ``ids`` as little-endian 32-bit
    integers in one binary value instead of an array. A null or empty text is its end token alone; repeated
    rows are packed as often as they occur; a null ``doc_id`` stays null; an empty table
    has no pieces. Other columns are ignored.
    """
    written = keep(token_table(docs, tokenizer), "tokens")
    placed = written.withColumn("first", global_start(part_offsets(written)))

    def pieces_of(values: pa.Array, ends: np.ndarray) -> pa.Array:
        if not as_bytes:
            return pa.ListArray.from_arrays(ends.astype(np.int32), values)
        data = pa.py_buffer(values.to_numpy(zero_copy_only=False).astype("<i4", copy=False))
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), data])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                first = rows["first"].to_numpy(zero_copy_only=False)
                count = rows["n_tokens"].to_numpy(zero_copy_only=False)
                if not len(first):
                    continue
                sequence = first // length
                pieces = (first + count - 1) // length - sequence + 1
                row = np.repeat(np.arange(len(first)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                number = sequence[row] + nth
                begin = np.maximum(first[row], number * length)
                size = np.minimum(first[row] + count[row], (number + 1) * length) - begin
                # pieces follow each other as the documents do, so the ids need no copying
                ids = pieces_of(rows["ids"].flatten(), np.append(0, np.cumsum(size)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)), pa.array(begin - first[row]), pa.array(size), ids,
                     pa.array(count[row]), pa.array(number), pa.array(begin - number * length)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.select("doc_id", "first", "n_tokens", "ids").mapInArrow(cut, PIECES.format("binary" if as_bytes else "array<int>"))


def with_checksum(df: DataFrame, column: str = "ids") -> DataFrame:
    """Replace an array of ids by ``ids_crc32``, the CRC-32 of its little-endian 32-bit ids."""
    @F.pandas_udf("long")
    def checksum(ids):
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))

    return df.withColumn("ids_crc32", checksum(column)).drop(column)
