"""Approximate nearest neighbours by multiprobe hashing with Gaussian projections."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stancewire.llm.groups import bounds, whole_groups
from stancewire.llm.storage import keep
from stancewire.session import ship_package

BLOCK_ROWS = 4_000  # larger buckets are searched in several blocks
QUERY_ROWS = 500
FOUND_ROWS = 400_000
SAMPLE_ROWS = 2_000  # sent to every task, to know early which candidates cannot be among the nearest found
SHORTEST = 0.5  # of the longest vector in a group of similar lengths
GROUP = 0x1E3779B97F4A7C15  # sets the buckets of one group apart from the next one's
FOUND = "query_id long, vec_id long, score double"


class BucketHasher:
    """Buckets of unit-scale vectors: floor((a.x + b) / w) for several Gaussian a, in several tables."""

    def __init__(self, dims: int, tables: int, functions: int, width: float, probes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.a = rng.standard_normal((tables, dims + 1, functions))
        self.b = rng.uniform(0, width, (tables, 1, functions))
        self.code = rng.integers(1, 2**63, (tables, functions), dtype=np.int64) | 1
        self.steps = np.array(list(product((0, -1, 1), repeat=functions)))
        self.width, self.probes = width, probes

    def own(self, points: np.ndarray) -> np.ndarray:
        """The bucket of each point in each table."""
        return np.stack([(np.floor((points @ a + b) / self.width).astype(np.int64) * c).sum(axis=1) ^ t
                         for t, (a, b, c) in enumerate(zip(self.a, self.b, self.code))], axis=1)

    def likely(self, points: np.ndarray) -> np.ndarray:
        """The buckets most likely to hold a point's neighbours, best first in each table.

        The estimate of a neighbouring bucket adds up the squared distances from the point's
        projections to the borders that are crossed.
        """
        found = []
        for t, (a, b, c) in enumerate(zip(self.a, self.b, self.code)):
            place = (points @ a + b) / self.width
            at = np.floor(place)
            inside = place - at
            cost = inside**2 @ (self.steps == -1).T + (1 - inside) ** 2 @ (self.steps == 1).T
            best = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
            found.append(((at[:, None, :].astype(np.int64) + self.steps[best]) * c).sum(axis=2) ^ t)
        return np.concatenate(found, axis=1)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
            k: int) -> tuple:
    """Each query's ``k`` largest inner products of at least ``least``: query ids, row ids, scores.

    A matrix product picks the candidates; their scores are then summed one pair at a time
    in a fixed order, so equal vectors get equal scores and ties can go to the smaller id.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    last = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
    last = np.maximum(last, least)
    slack = 1e-9 * (1 + abs(np.where(np.isfinite(last), last, 0)))
    row, column = np.nonzero((rough >= (last - slack)[:, None]) & np.isfinite(rough))
    return best(query_ids[row], ids[column], np.einsum("ij,ij->i", queries[row], vectors[column]), k)


def best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """The ``k`` best different rows of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    query_ids, ids, scores = query_ids[order], ids[order], scores[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids, ids, scores = query_ids[new], ids[new], scores[new]
    starts = bounds(query_ids)
    rank = np.arange(len(ids)) - np.repeat(starts[:-1], np.diff(starts)) if len(ids) else np.arange(0)
    return query_ids[rank < k], ids[rank < k], scores[rank < k]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has the usual length, finite numbers only, and is not zero."""
    arrays = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = arrays.where("vec_id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = finite.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return finite.where(F.size("embedding") == (usual.dims if usual else 0))


def group_scales(lengths: list[float]) -> np.ndarray:
    """The longest length of each group, ascending; a length belongs to the first that is not smaller."""
    scales: list[float] = []
    for length in sorted(lengths, reverse=True):
        if not scales or length <= scales[-1] * SHORTEST:
            scales.append(length)
    return np.array(scales[::-1])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 6, functions: int = 8,
                       width: float = 3.0, probes: int = 24, seed: int = 11) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every query row.

    Vectors are grouped by length, scaled so that the longest of their group has length 1,
    and get one more component that brings each to length 1: nearness in space then follows
    the inner product. Every row enters one bucket of each table. A query visits ``probes``
    buckets of each table in every group, those with the best estimated chance first. A query
    that finds fewer than ``k`` is compared with all rows. Candidates are ranked by the exact product of the original
    vectors. A bucket of many rows or queries is searched in blocks of about ``BLOCK_ROWS``
    of each, so no task needs to hold more at a time. Of ``SAMPLE_ROWS`` fixed rows,
    those in a query's buckets are looked at first: if ``k`` of them are nearer than some
    candidate, it cannot enter the result and is not sent on.

    Result: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller
    ``vec_id``, and a query is not its own neighbour. Vectors that are null, zero, of an
    unusual length or with a component that is null or not finite take no part. Repeated
    ids count as one row. Smaller ``width`` or fewer ``probes`` search less and find less.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable_vectors(vectors).dropDuplicates(["vec_id"])
    largest = F.array_max(F.transform("embedding", F.abs))  # taken out first, as squares can be too large or small
    rows = rows.withColumn("largest", largest).withColumn(
        "length", F.col("largest") * F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (x / F.col("largest")) ** 2)))
    lengths = rows.groupBy(F.floor(F.log2("length") * 8)).agg(
        F.max("length").alias("longest"), F.first(F.size("embedding")).alias("dims")).collect()
    scales, dims = group_scales([r.longest for r in lengths]), lengths[0].dims if lengths else 1

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = BucketHasher(dims, tables, functions, width, probes, seed)
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                group = np.minimum(np.searchsorted(scales, part["length"].to_numpy()), len(scales) - 1)
                points = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) / scales[group][:, None]
                rest = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))
                own = hasher.own(np.column_stack([points, rest])) + (group * GROUP)[:, None]
                asks = part["asks"].to_numpy(zero_copy_only=False).astype(bool)
                seek = points[asks] / np.linalg.norm(points[asks], axis=1, keepdims=True)
                likely = hasher.likely(np.column_stack([seek, np.zeros(len(seek))]))[:, None] + (np.arange(len(scales)) * GROUP)[:, None]
                visited = np.where(asks, likely.shape[1] * likely.shape[2], 0)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["embedding"], part["asks"],
                     pa.ListArray.from_arrays((np.arange(part.num_rows + 1) * tables).astype(np.int32), own.ravel()),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(visited)).astype(np.int32), likely.ravel())],
                    names=["vec_id", "embedding", "asks", "own", "likely"])

    hashed = keep(rows.select("vec_id", "embedding", "length", F.coalesce(is_query, F.lit(False)).alias("asks")).mapInArrow(
        hash_rows, "vec_id long, embedding array<double>, asks boolean, own array<long>, likely array<long>"), "buckets")
    some = hashed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "embedding", "own").collect()
    sample = spark.sparkContext.broadcast((np.array([r.vec_id for r in some]), np.array([r.embedding for r in some]).reshape(-1, dims),
                                           np.array([r.own for r in some]).reshape(-1, tables)))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, own = sample.value
        for batch in batches:
            least = np.full(batch.num_rows, -np.inf)
            for i, (name, point, likely) in enumerate(zip(batch["vec_id"].to_pylist(), batch["embedding"], batch["likely"])):
                met = np.isin(own, likely.values.to_numpy()).any(axis=1) & (ids != name)
                if met.sum() >= k:
                    least[i] = np.partition(points[met] @ point.values.to_numpy(), -k)[-k]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(least), batch["likely"]],
                                             names=["vec_id", "embedding", "least", "likely"])

    queries = keep(hashed.where("asks").select("vec_id", "embedding", "likely").mapInArrow(
        bound, "vec_id long, embedding array<double>, least double, likely array<long>"), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count = [], 0

        def merged() -> tuple:
            return best(*(np.concatenate(x) for x in zip(*found)), k)

        for table in whole_groups(batches, "place", BLOCK_ROWS):
            places, ids = table["place"].to_numpy(), table["vec_id"].to_numpy()
            asks, least = table["asks"].to_numpy(), table["least"].to_numpy()
            points = table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
            starts = bounds(places)
            for start, end in zip(starts[:-1], starts[1:]):
                first = start + int(np.searchsorted(asks[start:end], True))
                if first == start:
                    continue
                for at in range(first, end, QUERY_ROWS):
                    to = min(end, at + QUERY_ROWS)
                    found.append(nearest(ids[start:first], points[start:first], ids[at:to], points[at:to], least[at:to], k))
                    count += len(found[-1][0])
                if count > FOUND_ROWS:
                    found = [merged()]
                    count = len(found[0][0])
                    if count > FOUND_ROWS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[0]], names=["query_id", "vec_id", "score"])
                        found, count = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names=["query_id", "vec_id", "score"])

    def ranked(stored: DataFrame, asked: DataFrame) -> DataFrame:
        """The nearest rows that each query meets in a ``bucket``."""
        def blocks(table: DataFrame, name: str) -> DataFrame:
            return table.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

        both = blocks(stored, "row_blocks").join(blocks(asked, "query_blocks"), "bucket")

        def placed(table: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
            spread = table.join(both, "bucket").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            return spread.select(F.xxhash64("bucket", "row_blocks", "query_blocks").alias("place"), "vec_id", "embedding", "least",
                                 F.lit(asks).alias("asks"))

        together = placed(stored, "row_blocks", "query_blocks", False).union(placed(asked, "query_blocks", "row_blocks", True))
        candidates = together.repartition("place").sortWithinPartitions("place", "asks").mapInArrow(search, FOUND).distinct()
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    unbounded = F.lit(float("-inf")).alias("least")
    found = keep(ranked(hashed.select("vec_id", "embedding", unbounded, F.explode("own").alias("bucket")),
                        queries.select("vec_id", "embedding", "least", F.explode("likely").alias("bucket"))), "neighbours")
    full = found.where(F.col("rank") == k).select("query_id")
    short = queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    one = F.lit(0).alias("bucket")
    return found.join(full, "query_id", "left_semi").select(*found.columns).union(
        ranked(hashed.select("vec_id", "embedding", unbounded, one), short.select("vec_id", "embedding", unbounded, one)))
