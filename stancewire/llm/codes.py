"""Compressing vectors to one byte per part, with codebooks learned by dual-tree clustering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.storage import keep
from stancewire.llm.vectors import added_up, finite_vectors, first_vectors, slots, whole_numbers
from stancewire.session import ship_package

BLOCK_ROWS = 4_096  # vectors under one tree
LEAF_ROWS = 64


def levels(rows: int, leaf: int) -> list[np.ndarray]:
    """Where the nodes of a tree begin and end, level by level: each node is halved down to ``leaf`` rows."""
    found = [np.array([0, rows])]
    while np.diff(found[-1]).min() >= 2 * leaf:
        edges = found[-1]
        found.append(np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2])))
    return found


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which every node is a run of rows, halved along its widest component."""
    order = np.arange(len(points))
    for edges in levels(len(points), leaf)[:-1]:
        for start, end in zip(edges[:-1], edges[1:]):
            own = points[order[start:end]]
            widest = own[:, np.ptp(own, axis=0).argmax()]
            order[start:end] = order[start:end][np.argpartition(widest, (end - start) // 2)]
    return order


class Tree:
    """The bounding box and the sum of every node over points in ``tree_order``."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.points, self.edges = points, levels(len(points), leaf)
        self.low, self.high, self.sum = (self._all_levels(f) for f in (np.minimum, np.maximum, np.add))

    def _all_levels(self, combine: np.ufunc) -> list[np.ndarray]:
        found = [combine.reduceat(self.points, self.edges[-1][:-1], axis=0)]
        while len(found[-1]) > 1:
            found.append(combine(found[-1][::2], found[-1][1::2]))
        return found[::-1]


def nearest_entries(tree: Tree, entries: Tree, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the smaller number, and each entry's sums and count.

    ``numbers`` names the entries in the order of their tree. Both trees are descended
    together. A pair of nodes is dropped if its boxes lie farther apart than the farthest
    points of another pair of the same points. Points left with one entry take it as a whole
    node, whose sum is known; the remaining leaves are measured one point at a time.
    """
    count, width = len(numbers), tree.points.shape[1]
    chosen = np.empty(len(tree.points), dtype=np.int64)
    total = np.zeros((count, width + 1), dtype=np.int64)
    own, other = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    depth, entry_depth = 0, 0
    while len(own):
        low, high = tree.low[depth][own], tree.high[depth][own]
        entry_low, entry_high = entries.low[entry_depth][other], entries.high[entry_depth][other]
        gap = np.maximum(0, np.maximum(low - entry_high, entry_low - high))
        least = (gap**2).sum(axis=1)
        most = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        reach = np.repeat(np.minimum.reduceat(most, starts), np.diff(np.append(starts, len(own))))
        own, other = own[least <= reach], other[least <= reach]

        edges, entry_edges = tree.edges[depth], entries.edges[entry_depth]
        single = (np.bincount(own)[own] == 1) & (entry_edges[other + 1] - entry_edges[other] == 1)
        for node, entry in zip(own[single], numbers[entry_edges[other[single]]]):
            chosen[edges[node]:edges[node + 1]] = entry
            total[entry] += np.append(tree.sum[depth][node], edges[node + 1] - edges[node])
        own, other = own[~single], other[~single]

        last, entry_last = depth == len(tree.edges) - 1, entry_depth == len(entries.edges) - 1
        if not entry_last and (last or entry_depth <= 2 * depth):
            own, other, entry_depth = own.repeat(2), (2 * other[:, None] + [0, 1]).ravel(), entry_depth + 1
        elif not last:
            own, other, depth = np.concatenate([2 * own, 2 * own + 1]), np.tile(other, 2), depth + 1
            order = np.argsort(own, kind="stable")
            own, other = own[order], other[order]
        else:
            break

    uncertain = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own
    for start, end in zip(uncertain, np.append(uncertain[1:], len(own))):
        node = slice(edges[own[start]], edges[own[start] + 1])
        places = np.concatenate([np.arange(entry_edges[i], entry_edges[i + 1]) for i in other[start:end]])
        places = places[np.argsort(numbers[places])]
        candidates = entries.points[places]
        # the squared length of the point itself is the same for all candidates
        distance = (candidates**2).sum(axis=1) - 2 * (tree.points[node] @ candidates.T)
        chosen[node] = numbers[places[distance.argmin(axis=1)]]
        np.add.at(total, chosen[node], np.column_stack([tree.points[node], np.ones(len(distance), dtype=np.int64)]))
    return chosen, total


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Replace every part of every vector by the number of its nearest codebook entry.

    Components become integers (times ``scale``, rounded down), and vectors are cut into
    equal consecutive ``parts`` with a codebook each. It starts as the vectors with the
    smallest ids. Each round assigns every part to its nearest entry and moves every entry to
    the mean of its parts, rounded down; unused entries stay. Distances and sums are exact,
    so results do not depend on how rows are divided among tasks. Vectors are stored once in
    blocks, each in the order of a tree per part.

    Result: the codes, and the codebooks as an array by part, entry and component. Codes
    have ``vec_id``, ``label``, ``code`` (a byte per part) and ``error`` (squared distance to
    the entries), one row per row. Vectors that are null or empty, or hold a component that
    is null or not finite, take no part; of the rest, only those of the most frequent length
    that ``parts`` divides do. Ties go to the lower entry, repeated rows count each, null ids
    start an entry only if there are too few others. With fewer vectors than ``entries`` the
    codebooks are shorter; an empty table gives no rows. Columns besides ``label`` are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    ship_package(vectors.sparkSession)
    rows = finite_vectors(vectors, scale, "label").where(F.size("embedding") % parts == 0)
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual.dims if usual else parts
    width, rows = dims // parts, rows.where(F.size("embedding") == dims)
    books = first_vectors(rows, F.col("vec_id"), entries, scale).reshape(-1, parts, width).transpose(1, 0, 2)
    label = vectors.schema["label"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                points = whole_numbers(block["embedding"], dims, scale).reshape(-1, parts, width).transpose(1, 0, 2)
                orders = [tree_order(own, LEAF_ROWS) for own in points]
                whole = np.array([0, block.num_rows], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, block["vec_id"]), pa.ListArray.from_arrays(whole, block["label"]),
                     pa.ListArray.from_arrays(whole * parts, np.concatenate(orders).astype(np.int32)),
                     pa.ListArray.from_arrays(whole * dims, np.concatenate([p[o].ravel() for p, o in zip(points, orders)]).astype(np.int32))],
                    names=["vec_ids", "labels", "orders", "points"])

    blocks = keep(rows.select("vec_id", "label", "embedding").mapInArrow(
        plant, f"vec_ids array<long>, labels array<{label}>, orders array<int>, points array<int>"), "trees")

    def assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
        """Each block's row, points by part, and the nearest entries and sums of each part."""
        orders = [tree_order(book, 1) for book in books]
        shelves = [Tree(book[order], 1) for book, order in zip(books, orders) if book.size]
        for batch in batches:
            for row in range(batch.num_rows):
                points = batch["points"][row].values.to_numpy().astype(np.int64).reshape(parts, -1, width)
                yield batch, row, points, [nearest_entries(Tree(own, LEAF_ROWS), shelf, order)
                                           for own, shelf, order in zip(points, shelves, orders)]

    def sums(books: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], width + 1), dtype=np.int64)
            for *_, found in assigned(batches, books):
                total += np.stack([own for _, own in found])
            yield slots(total)

        return blocks.select("points").mapInArrow(add, "slot long, value long")

    for _ in range(rounds if books.size else 0):
        total = added_up(sums(books), (parts, books.shape[1], width + 1))
        used = total[:, :, -1] > 0
        books = books.copy()
        books[used] = total[used][:, :-1] // total[used][:, -1:]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, points, found in assigned(batches, books):
            orders = batch["orders"][row].values.to_numpy().reshape(parts, -1)
            code, error = np.empty(orders.T.shape, dtype=np.uint8), np.zeros(orders.shape[1], dtype=np.int64)
            for part, (order, (chosen, _)) in enumerate(zip(orders, found)):
                code[order, part] = chosen
                error[order] += ((points[part] - books[part][chosen]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_ids"][row].values, batch["labels"][row].values, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                names=["vec_id", "label", "code", "error"])

    return keep(blocks.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long"), "codes"), books
