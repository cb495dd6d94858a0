"""Clusters and compressed vectors against plain Python with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancewire.llm import clustering, codes, queries
from stancewire.llm.storage import read_table

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, slot int, error int, point int"
INCOMPLETE = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [1.0, 0.0, 0.0, float("-inf")], [0.5] * 3]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(point, centres):
    return min((squared(point, c), i) for i, c in enumerate(centres))


def settled(points, centres, rounds):
    """Centres after some rounds, each at the mean of the points nearest to it, rounded down."""
    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[nearest(p, centres)[1]].append(p)
        centres = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else old for i, old in enumerate(centres)]
    return centres


def table(spark, dims, n=260):
    rng = random.Random(dims)
    middles = [[rng.gauss(0, 3) for _ in range(dims)] for _ in range(7)]
    rows = [(i * 37 % 1009, [m + rng.gauss(0, 0.3) for m in rng.choice(middles)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [rows[3]] * 20 + [(5000 + i, rows[4][1], 2) for i in range(30)] + [(None, rows[5][1], None), (6000, [0.0] * dims, 1)]
    rows += [(7000 + i, x, 1) for i, x in enumerate(INCOMPLETE)]
    kept = [r for r in rows if r[1] and len(r[1]) == dims and all(x is not None and math.isfinite(x) for x in r[1])]
    return spark.createDataFrame([(*r, "x", 1, 1, 1) for r in rows], SCHEMA).repartition(5), kept


def test_clusters(spark):
    rows, kept = table(spark, 4)
    points = [[math.floor(256 * x) for x in v] for _, v, _ in kept]
    order = sorted((i, v) for i, v in zip([hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "z" for i, _, _ in kept], points))
    centres = settled(points, [v for _, v in order[:9]], 5)
    members, found = clustering.cluster_vectors(rows, clusters=9, rounds=5, dims=4, pivots=3)
    assert found.tolist() == centres
    assert Counter(members.collect()) == Counter((i, c, d) for (i, _, _), (d, c) in zip(kept, (nearest(p, centres) for p in points)))


@pytest.mark.parametrize("entries", [1, 5, 24])
def test_codes(spark, monkeypatch, entries):
    monkeypatch.setattr(codes, "LEAF_ROWS", 4)
    monkeypatch.setattr(codes, "BLOCK_ROWS", 50)
    rows, kept = table(spark, 4)
    points = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    first = [v for _, v in sorted(((math.inf if i is None else i), v) for (i, _, _), v in zip(kept, points))[:entries]]
    books = [settled([p[a:a + 2] for p in points], [v[a:a + 2] for v in first], 3) for a in (0, 2)]
    found, learned = codes.compress_vectors(rows, parts=2, entries=entries, rounds=3)
    assert learned.tolist() == books
    ends = [[nearest(p[2 * part:2 * part + 2], book) for part, book in enumerate(books)] for p in points]
    assert Counter((r.vec_id, r.label, bytes(r.code), r.error) for r in found.collect()) == Counter(
        (i, label, bytes(c for _, c in end), sum(d for d, _ in end)) for (i, _, label), end in zip(kept, ends))


def test_whole_nodes_are_assigned_as_every_point_would_be():
    rng = np.random.default_rng(3)
    middles = rng.integers(-4000, 4000, (12, 3))
    points, book = middles[rng.integers(0, 12, 900)] + rng.integers(-40, 40, (900, 3)), np.repeat(middles, 2, axis=0)
    order, numbers = codes.tree_order(points, 8), codes.tree_order(book, 1)
    chosen, total = codes.nearest_entries(codes.Tree(points[order], 8), codes.Tree(book[numbers], 1), numbers)
    plain = clustering.distances(points[order], book).argmin(axis=1)
    assert (chosen == plain).all() and total[:, -1].tolist() == np.bincount(plain, minlength=24).tolist()
    assert (total[:, :-1] == np.stack([points[order][plain == i].sum(axis=0) for i in range(24)])).all()


def test_jobs_on_landed_embeddings(spark, small):
    rows = sorted(read_table(spark, small, "embeddings").collect())
    points = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centres = np.array([points[i] for i in start])
    every = np.array(list(points.values()))
    for _ in range(5):
        own = clustering.distances(every, centres).argmin(axis=1)
        centres = np.array([every[own == i].sum(axis=0) // (own == i).sum() if (own == i).any() else c for i, c in enumerate(centres)])
    apart = clustering.distances(every, centres)
    own, least = apart.argmin(axis=1), apart.min(axis=1)
    expected = {i: (c, d, least[own == c].sum(), least.sum(), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
                for i, c, d in zip(points, own, least)}
    found = queries.embedding_clusters(spark, small)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected

    parts = np.array([[math.floor(1024 * x) for x in r.embedding] for r in rows]).reshape(-1, 4, 16).transpose(1, 0, 2)
    books, codes_found, error = [], [], 0
    for own in parts:
        book = own[:256]
        for _ in range(4):
            at = clustering.distances(own, book).argmin(axis=1)
            book = np.array([own[at == i].sum(axis=0) // (at == i).sum() if (at == i).any() else c for i, c in enumerate(book)])
        apart = clustering.distances(own, book)
        books.append(book)
        codes_found.append(apart.argmin(axis=1))
        error = error + apart.min(axis=1)
    by_label = Counter()
    for r, e in zip(rows, error):
        by_label[r.label] += int(e)
    name = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    assert sorted(map(tuple, queries.embedding_codes(spark, small).collect())) == [
        (r.vec_id, bytes(code).hex(), e, by_label[r.label], name) for r, code, e in zip(rows, np.array(codes_found).T.tolist(), error)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for rows in (none, none.union(spark.createDataFrame([(1, None, 1, "x", 1, 1, 1)], SCHEMA))):
        members, centroids = clustering.cluster_vectors(rows)
        found, books = codes.compress_vectors(rows)
        assert members.count() == found.count() == centroids.size == books.size == 0


def test_more_clusters_than_vectors(spark):
    rows = spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.col("id") * 1.0, F.lit(1e5)).alias("embedding"), F.lit(1).alias("label"))
    members, centroids = clustering.cluster_vectors(rows, dims=2)
    assert sorted(centroids.tolist()) == [[256 * i, 25_600_000] for i in range(3)] and {r.distance for r in members.collect()} == {0}
    found, books = codes.compress_vectors(rows, parts=2)
    assert books.shape == (2, 3, 1) and sorted(bytes(r.code) for r in found.collect()) == [b"\0\0", b"\1\0", b"\2\0"]
