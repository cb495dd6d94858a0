"""Clustering vectors around centroids, with distances to fixed pivots to rule centroids out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.storage import keep
from stancewire.llm.vectors import added_up, finite_vectors, first_vectors, slots, whole_numbers
from stancewire.session import ship_package

ROWS = 4_000  # compared with all centroids at a time


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every other, exact."""
    found = np.empty((len(points), len(others)), dtype=np.int64)
    for i, other in enumerate(others):
        found[:, i] = ((points - other) ** 2).sum(axis=1)
    return found


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each the farthest from those chosen before."""
    chosen = points[:1]
    while 0 < len(chosen) < count:
        nearest = distances(points, chosen).min(axis=1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroid_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid and the squared distance; ties: the smaller number.

    By the triangle inequality a centroid is at least as far away as their distances to any
    pivot differ. Each point measures centroids in the order of this bound and stops once
    the next bound exceeds the best distance found.
    """
    bound = np.zeros((len(points), len(centroids)))
    for own, other in zip(to_pivots.T, centroid_to_pivots.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    # the pivots' distances are rounded, so a bound counts as slightly less
    bound = np.maximum(0, bound - 1e-9 * (1 + max(to_pivots.max(initial=0), centroid_to_pivots.max(initial=0)))) ** 2
    order = np.argsort(bound, axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max)
    chosen = np.zeros(len(points), dtype=np.int64)
    left = np.arange(len(points))
    for place in range(len(centroids)):
        left = left[bound[left, order[left, place]] <= best[left]]
        if not len(left):
            break
        number = order[left, place]
        apart = points[left] - centroids[number]
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = (distance < best[left]) | (distance == best[left]) & (number < chosen[left])
        best[left[nearer]], chosen[left[nearer]] = distance[nearer], number[nearer]
    return chosen, best


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256,
                    seed: int = 2, pivots: int = 16) -> tuple[DataFrame, np.ndarray]:
    """Group vectors around ``clusters`` centroids: the members, and the final centroids.

    Components become integers (times ``scale``, rounded down). The centroids start as the
    vectors whose ids have the smallest hashes with ``seed``. Each round assigns every vector
    to its nearest centroid and moves every centroid to the mean of its vectors, rounded down;
    a centroid without vectors stays. All distances and sums are exact, so results do not
    depend on how rows are divided among tasks. Distances to ``pivots`` fixed points are
    written once with the vectors, and spare most distances where the data has structure.

    Members: ``vec_id``, ``cluster`` (from 0) and ``distance`` (squared), one row per row.
    Vectors that are null, have another number of components than ``dims``, or one that is
    null or not finite take no part. Ties go to the smaller cluster. Repeated rows count
    each; null ids start a centroid only if there are too few others. With fewer vectors
    than ``clusters`` there are fewer centroids; an empty table gives no rows and no
    centroids. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = finite_vectors(vectors, scale).where(F.size("embedding") == dims)
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = first_vectors(rows, start, clusters, scale).reshape(-1, dims)
    fixed = spread_out(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch["embedding"], dims, scale)
            ends = np.arange(len(points) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(ends * dims, points.ravel().astype(np.int32)),
                 pa.ListArray.from_arrays(ends * len(fixed), np.sqrt(distances(points, fixed)).ravel())],
                names=["vec_id", "point", "to_pivots"])

    table = keep(rows.select("vec_id", "embedding").mapInArrow(
        measure, "vec_id long, point array<int>, to_pivots array<double>"), "pivot-distances")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        centroid_to_pivots = np.sqrt(distances(centroids, fixed))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                points = part["point"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)
                to_pivots = part["to_pivots"].flatten().to_numpy().reshape(len(points), -1)
                yield part["vec_id"], points, *nearest_centroids(points, to_pivots, centroids, centroid_to_pivots)

    def sums(centroids: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dims + 1), dtype=np.int64)
            for _, points, chosen, _ in assigned(batches, centroids):
                for number in np.unique(chosen):
                    own = points[chosen == number]
                    total[number] += np.append(own.sum(axis=0), len(own))
            yield slots(total)

        return table.mapInArrow(add, "slot long, value long")

    for _ in range(rounds if len(centroids) else 0):
        total = added_up(sums(centroids), (len(centroids), dims + 1))
        used = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[used] = total[used, :-1] // total[used, -1:]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return keep(table.mapInArrow(label, "vec_id long, cluster int, distance long"), "clusters"), centroids
