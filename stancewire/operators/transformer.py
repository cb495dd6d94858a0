"""Stance labels from a fine-tuned transformer that was exported to ONNX.

The network and its word pieces are values, sent to the executors once. Each task loads them
once and then encodes and scores its prompts a few at a time, so memory follows neither the
table nor the size of its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..config import LABELS, MAX_PROMPT_TOKENS
from ..functions.labels import decode_logits
from ..session import ship_package

TOGETHER = 32  # prompts that are padded to one length and scored at a time
ENCODED = 256  # texts whose word pieces a task holds at a time


def in_parts(batches: Iterator[pd.Series], size: int) -> Iterator[pd.Series]:
    """The same values in the same order, at most ``size`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.iloc[start:start + size]


def encode_texts(df: DataFrame, column: str, vocabulary: Sequence[str], max_length: int = MAX_PROMPT_TOKENS) -> DataFrame:
    """Add ``input_ids, attention_mask, n_tokens, truncated`` of a text column.

    ``vocabulary`` lists uncased word pieces; a piece's place is its id. ``n_tokens`` counts
    the pieces of the whole text with the two special ones, of which the first ``max_length``
    are kept. A null text is encoded as an empty one.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(list(vocabulary))

    @F.pandas_udf("input_ids array<int>, attention_mask array<int>, n_tokens int, truncated boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from tokenizers import BertWordPieceTokenizer

        pieces = BertWordPieceTokenizer({piece: i for i, piece in enumerate(shared.value)}, lowercase=True, strip_accents=True)
        pieces.enable_truncation(max_length)
        for texts in in_parts(batches, ENCODED):
            found = pieces.encode_batch(texts.fillna("").tolist())
            cut = [sum(len(rest.ids) - 2 for rest in one.overflowing) for one in found]
            yield pd.DataFrame({"input_ids": [one.ids for one in found], "attention_mask": [one.attention_mask for one in found],
                                "n_tokens": [len(one.ids) + more for one, more in zip(found, cut)], "truncated": [more > 0 for more in cut]})

    return df.withColumn("_encoded", encode(F.col(column))).select(*df.columns, "_encoded.*")


def padded(rows: Sequence[Sequence[int]]) -> np.ndarray:
    """Rows of different lengths as one array, filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows))), dtype=np.int64)
    for place, row in zip(out, rows):
        place[:len(row)] = row
    return out


class TransformerScorer:
    """Labels rows that hold a ``prompt``; adds ``logits``, ``truncated`` and ``label``.

    ``network`` is the content of an ONNX file with the inputs ``input_ids`` and
    ``attention_mask`` and, as its first output, a logit for each label.
    """

    def __init__(self, network: bytes, vocabulary: Sequence[str], max_length: int = MAX_PROMPT_TOKENS) -> None:
        self.network, self.vocabulary, self.max_length = bytes(network), list(vocabulary), max_length

    def label(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self.network)

        @F.pandas_udf("array<double>")
        def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1  # Spark runs a task on every core
            options.enable_cpu_mem_arena = False  # it would keep the memory of every length of prompt
            session = onnxruntime.InferenceSession(shared.value, options, providers=["CPUExecutionProvider"])
            for ids, masks in batches:
                # Prompts of like length together, so that little of the work is padding.
                order, logits = np.argsort(ids.map(len).to_numpy(), kind="stable"), [None] * len(ids)
                for start in range(0, len(order), TOGETHER):
                    rows = order[start:start + TOGETHER]
                    feeds = {"input_ids": padded(ids.iloc[rows].tolist()), "attention_mask": padded(masks.iloc[rows].tolist())}
                    for row, found in zip(rows, session.run(None, feeds)[0]):
                        logits[row] = found.astype(float).tolist()
                yield pd.Series(logits)

        encoded = encode_texts(df, "prompt", self.vocabulary, self.max_length)
        scored = encoded.withColumn("logits", score("input_ids", "attention_mask")).drop("input_ids", "attention_mask", "n_tokens")
        return scored.withColumn("label", decode_logits(F.col("logits"), LABELS))
