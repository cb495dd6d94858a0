"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.components import connected_components
from stancewire.llm.storage import keep
from stancewire.session import ship_package

SEED = 42
GROUP_ROWS = 50_000  # fingerprints that a group has on average, at most
PREFIX_BITS = range(10, 41)
MAX_VARIANTS = 4_000_000  # generated at once in a task
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles, repeats included.

    Words are separated by ASCII white space, and A to Z count as lower case. A text of
    fewer words is one shingle; without any word the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    ends, starts = ends[last:].tolist(), starts[: len(words) - last].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([digest(line[i:j], SEED) for i, j in
                           zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def flips(bits: int, most: int) -> np.ndarray:
    """Masks of at most ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)],
                    dtype=np.uint64)


def colliding(origin: np.ndarray, base: np.ndarray, left: np.ndarray, bits: int) -> np.ndarray:
    """Fingerprints that share a variant, as rows of (larger, smallest of those sharing it).

    ``base`` is what ``origin`` has become so far, and up to ``left`` more of its lowest
    ``bits`` bits may flip. Too many variants are made in two halves, by the value of their
    highest free bit, so memory stays bounded.
    """
    masks = [flips(bits, n) for n in range(int(left.max(initial=0)) + 1)]
    if bits and sum(len(m) * int((left == n).sum()) for n, m in enumerate(masks)) > MAX_VARIANTS:
        top, halves = np.uint64(1 << (bits - 1)), []
        for value in (False, True):
            other = ((base & top) != 0) != value
            able = left >= other
            half = np.where(other, base ^ top, base)[able]
            halves.append(colliding(origin[able], half, (left - other)[able], bits - 1))
        return np.unique(np.concatenate(halves), axis=0)
    variants = np.concatenate([np.bitwise_xor.outer(base[left == n], m).ravel() for n, m in enumerate(masks)])
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty((0, 2), dtype=np.uint64)
    sources = np.concatenate([np.repeat(origin[left == n], len(m)) for n, m in enumerate(masks)])
    place = np.searchsorted(shared, variants)
    hit = shared[np.minimum(place, len(shared) - 1)] == variants
    place, sources = place[hit], sources[hit]
    least = np.full(len(shared), np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, place, sources)
    pairs = np.column_stack([sources, least[place]])
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def prefix_length(prints: int, radius: int) -> int:
    """How many bits divide so many fingerprints into groups of at most ``GROUP_ROWS`` on average."""
    sent = (sum(comb(bits, n) for n in range(radius + 1)) for bits in PREFIX_BITS)
    return next((bits for bits, copies in zip(PREFIX_BITS, sent) if prints * copies <= GROUP_ROWS << bits), PREFIX_BITS[-1])


def close_pairs(prints: DataFrame, max_distance: int = 4, prefix_bits: int | None = None) -> DataFrame:
    """Links between different fingerprints at ``max_distance`` or fewer bits: ``a``, ``b``.

    Two such fingerprints both reach some 64-bit value by flipping at most half of
    ``max_distance`` bits. Every fingerprint makes all these variants, and equal variants
    meet. All that share a variant are within ``max_distance`` of each other, so links to
    the smallest of them join the same fingerprints as all pairs would, and their number
    grows with the fingerprints and not with their pairs.

    Variants are shuffled by their first ``prefix_bits`` bits: a fingerprint is sent once
    for each prefix that its variants have, and the receiving task makes the rest. More
    bits make smaller groups and more rows; the result is the same. By default their number
    follows that of the fingerprints, so that groups stay as small when the corpus grows.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: variants lie within half of it")
    ship_package(prints.sparkSession)
    different, radius = prints.select("fingerprint").distinct(), max_distance // 2
    if prefix_bits is None:
        prefix_bits = prefix_length(different.count(), radius)
    low = 64 - prefix_bits
    masks = [int(m) for m in flips(prefix_bits, radius)]
    prefix = F.shiftrightunsigned("fingerprint", low)
    buckets = F.explode(F.array(*[prefix.bitwiseXOR(F.lit(m).cast("long")) for m in masks])).alias("bucket")

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        origin = rows["fingerprint"].to_numpy().view(np.uint64)
        bucket = np.uint64(key[0].as_py())
        spent = np.bitwise_count((origin >> np.uint64(low)) ^ bucket).astype(np.int64)
        base = (origin & np.uint64((1 << low) - 1)) | (bucket << np.uint64(low))
        pairs = colliding(origin, base, radius - spent, low).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    found = (different.select("fingerprint", buckets)
             .groupBy("bucket").applyInArrow(meet, "a long, b long"))
    return found.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """For every row: ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Documents belong together when a chain of fingerprints joins them, each step at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` of the group. Null
    texts count as empty, all texts without words share fingerprint 0, null ids are never
    the smallest, and repeated rows share their group. An empty table gives no rows; other
    columns are ignored.
    """
    prints = keep(fingerprints(docs, shingle), "fingerprints")
    groups = connected_components(close_pairs(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    placed = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of each group of ``near_duplicates``, with all its columns.

    The row with the smallest ``doc_id`` stays; among equal ids the smallest hash of the
    text decides, and one of equal rows stays. Groups whose ids are all null are kept apart
    by their text.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    winners = groups.groupBy(F.coalesce("component_id", "text_hash"), F.isnull("component_id")).agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("row")).select(
        F.col("row.doc_id").alias("keep_id"), F.col("row.text_hash").alias("keep_hash"))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("own_hash"))
    kept = keyed.join(winners, (F.col("own_hash") == F.col("keep_hash")) & F.col("own_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return kept.dropDuplicates(["own_hash", "own_id"]).select("row.*")
