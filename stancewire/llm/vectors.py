"""Embeddings as whole numbers, and exact sums of them over a table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def finite_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles, and ``others``, of rows whose vector is complete.

    A vector takes part if it has components and all are finite numbers. Squared distances
    are kept in 64 bits; a vector that is too long for that, once multiplied by ``scale``,
    takes no part either (for 64 components and a scale of 1,024: beyond 131,071).
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"), *others)
    limit = F.sqrt(F.lit(2.0**60) / F.size("embedding")) / scale
    return rows.where("size(embedding) > 0").where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < limit)))


def whole_numbers(embeddings: pa.Array, width: int, scale: int) -> np.ndarray:
    """One row of integers per vector: each component times ``scale``, rounded down."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * scale).astype(np.int64).reshape(-1, width)


def first_vectors(vectors: DataFrame, order: Column, count: int, scale: int) -> np.ndarray:
    """The first ``count`` vectors in an ``order``, as integers; ties go by content."""
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(count).select("embedding").collect()
    return np.array([[math.floor(x * scale) for x in r.embedding] for r in rows], dtype=np.int64)


def slots(sums: np.ndarray) -> pa.RecordBatch:
    """A task's sums, without those that are 0, to be added up with other tasks'."""
    sums = sums.ravel()
    used = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["slot", "value"])


def added_up(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sums over all tasks, in an array of the ``shape`` that each task filled."""
    total = np.zeros(math.prod(shape), dtype=np.int64)
    found = parts.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total[found["slot"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)
