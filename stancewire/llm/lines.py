"""Near-duplicate lines: an edit-distance join on shared segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.components import connected_components
from stancewire.llm.groups import whole_groups
from stancewire.llm.storage import keep
from stancewire.session import ship_package

MIN_CHARS = 12
KEYS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000
BLOCK_ROWS = 2_000  # lines of a more frequent segment are compared in several blocks
MAX_FREQUENT = 1_000_000  # segments that every task may be told about: 16 MB


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """``edits + 1`` consecutive segments (start, size) of a text; the last ones are the longer."""
    parts = edits + 1
    short, longer = length // parts, length % parts
    sizes = [short] * (parts - longer) + [short + 1] * longer
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """Substrings of a text that a text within ``edits``, as long or shorter, has as a segment.

    Each is (the other text's length, number of the segment, start, size). Of ``edits``
    changes, some segment has at most as many before it as segments, and after it too, which
    bounds how far its match may have moved.
    """
    found = []
    for other in range(max(edits + 1, length - edits), length + 1):
        shift = length - other
        for i, (start, size) in enumerate(segments(other, edits)):
            rest = edits - i
            for at in range(max(0, start - i, start + shift - rest), min(length - size, start + i, start + shift + rest) + 1):
                found.append((other, i, at, size))
    return found


def within(a: str, b: str, edits: int) -> bool:
    """Whether two texts are at most ``edits`` insertions, deletions and replacements apart.

    For each number of edits, a few bits say which places of ``a`` near the diagonal are
    reachable after the read part of ``b``; each character of ``b`` moves them all at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    reach = [(1 << (edits + e + 1)) - (1 << edits) for e in range(edits + 1)]
    padded = "\0" * edits + a + "\0" * (2 * edits + 2)
    real = ((1 << len(a)) - 1) << edits  # padding equals nothing
    for j, c in enumerate(b):
        around = padded[j:j + 2 * edits + 1]
        if around == c * len(around):
            equal = band
        else:
            equal = 0
            at = around.find(c)
            while at >= 0:
                equal |= 1 << at
                at = around.find(c, at + 1)
        if j < edits or j + edits >= len(a):
            equal &= (real >> j) & band
        after = [reach[0] & equal]
        for e in range(1, edits + 1):
            after.append(((reach[e] & equal) | reach[e - 1] | (reach[e - 1] >> 1) | (after[e - 1] << 1)) & band)
        if not after[-1]:
            return False
        reach = after
    return bool(reach[-1] >> (len(a) - len(b) + edits) & 1)


def sketches(lines: list[str]) -> np.ndarray:
    """64 bits for each line: which letters, and which pairs of letters, occur an odd number of times.

    The low half is of letters and the high half of neighbouring pairs, both by hash. An
    edit changes at most two bits of the one and four of the other.
    """
    codes = np.frombuffer("\0".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(line) + 1 for line in lines])
    one = np.uint64(1)
    bits = one << (codes & np.uint64(31))
    bits[ends - 1] = 0
    pairs = one << (((codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(59)) + np.uint64(32))
    pairs[ends[:-1] - 1] = 0
    pairs[ends - 2] = 0
    bits[:-1] ^= pairs
    return np.bitwise_xor.reduceat(bits, ends - [len(line) + 1 for line in lines])


def allowed(length: int, edits: int, min_chars: int) -> int:
    """How many edits may link a line of this length to one that is as long or longer."""
    for most, least in ((edits, min_chars), (edits // 2, (min_chars + 1) // 2)):
        if length >= max(least, most + 1):
            return most
    return 0


def key_plan(length: int, edits: int, min_chars: int) -> tuple[list, list]:
    """The segments under which a line is stored, and the substrings by which it seeks others.

    Each is (seed, start, end) in bytes of UTF-32; the seed tells segments of other lengths,
    numbers and edits apart.
    """
    def key(other: int, most: int, i: int, start: int, size: int) -> tuple[int, int, int]:
        return (other * (edits + 1) + i) * (edits + 1) + most, 4 * start, 4 * (start + size)

    own = allowed(length, edits, min_chars)
    stored = [key(length, own, i, s, size) for i, (s, size) in enumerate(segments(length, own))] if own else []
    return stored, [key(m, most, i, s, size) for most in {edits, edits // 2} - {0} for m, i, s, size in probes(length, most)
                    if allowed(m, edits, min_chars) == most]


def spread(keys: np.ndarray, owners: np.ndarray, asks: np.ndarray, frequent: np.ndarray, blocks: np.ndarray) -> tuple:
    """Divide the rows of ``frequent`` keys (sorted) among blocks: new keys, and the row that each is for.

    With ``n`` blocks, a stored line is in one of ``n`` rows of a square and a seeking one in
    one of its ``n`` columns. Each goes to all ``n`` fields there, so any two meet in one.
    """
    rows = np.arange(len(keys))
    if not len(frequent):
        return keys, rows
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    n = np.where(frequent[at] == keys, blocks[at], 1)
    rows = np.repeat(rows, n)
    other = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
    n, own = n[rows], owners[rows] % n[rows]
    field = np.where(asks[rows], other * n + own, own * n + other)
    return keys[rows] + field * 0x1E3779B97F4A7C15, rows


def _frequent_segments(lines: DataFrame, edits: int, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which more than ``BLOCK_ROWS`` lines are stored, sorted, and their numbers of blocks.

    On corpora of billions of lines a block is larger: one ``MAX_FREQUENT``-th of the lines under such keys.
    Fewer than ``MAX_FREQUENT`` keys can exceed that, which bounds what is collected here.
    """
    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, plans = xxhash.xxh3_64_intdigest, {}
        for batch in batches:
            found = []
            for line in set(batch["line"].to_pylist()):
                n = len(line)
                if n not in plans:
                    plans[n] = key_plan(n, edits, min_chars)[0]
                data = line.encode("utf-32-le", "surrogatepass")
                found += {digest(data[s:e], seed) for seed, s, e in plans[n]}
            keys, times = np.unique(np.array(found, np.uint64).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "n"])

    counts = lines.select("line").mapInArrow(stored, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = keep(counts.where(F.col("n") > BLOCK_ROWS), "frequent-segments")
    block = max(BLOCK_ROWS, (counts.agg(F.sum("n")).first()[0] or 0) // MAX_FREQUENT)
    found = sorted((r.key, -(-r.n // block)) for r in counts.where(F.col("n") > block).collect())
    return np.array([k for k, _ in found], np.int64), np.array([n for _, n in found], np.int64)


def _candidates(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Pairs of different lines with a segment of one in a fitting place of the other: ``a``, ``b``."""
    frequent = lines.sparkSession.sparkContext.broadcast(_frequent_segments(lines, edits, min_chars))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, plans = xxhash.xxh3_64_intdigest, {}
        for batch in batches:
            hashes, owners, asks, times = [], [], [], []
            different = dict(zip(batch["line_id"].to_pylist(), batch["line"].to_pylist()))
            if not different:
                continue
            for name, line in different.items():
                n = len(line)
                if n not in plans:
                    plans[n] = key_plan(n, edits, min_chars)
                data = line.encode("utf-32-le", "surrogatepass")
                own = {digest(data[s:e], seed) for seed, s, e in plans[n][0]}
                other = {digest(data[s:e], seed) for seed, s, e in plans[n][1]}
                hashes += own
                hashes += other
                owners += [name] * (len(own) + len(other))
                asks += [False] * len(own) + [True] * len(other)
                times.append(len(own) + len(other))
            marks = np.repeat(sketches(list(different.values())), times)
            owners, asks = np.array(owners, np.int64), np.array(asks, bool)
            marks = (marks & ~np.uint64(1) | asks).view(np.int64)  # the lowest bit tells seeking lines, which saves shuffling a column
            places, rows = spread(np.array(hashes, np.uint64).view(np.int64), owners, asks, *frequent.value)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(owners[rows]), pa.array(marks[rows])],
                                             names=["key", "line_id", "sketch"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", KEYS_AT_ONCE):
            key, line, mark = (table[c].to_numpy() for c in ("key", "line_id", "sketch"))
            asks = (mark & 1).astype(bool)
            alone = np.append(True, key[1:] != key[:-1]) & np.append(key[1:] != key[:-1], True)
            key, line, asks, mark = key[~alone], line[~alone], asks[~alone], mark[~alone].view(np.uint64)
            order = np.lexsort((line, asks, key))
            key, line, asks, mark = key[order], line[order], asks[order], mark[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1]) | (asks[1:] != asks[:-1])
            key, line, asks, mark = key[new], line[new], asks[new], mark[new]
            stored, stored_lines, seeking, seeking_lines = key[~asks], line[~asks], key[asks], line[asks]
            stored_marks, seeking_marks = mark[~asks], mark[asks]
            first = np.searchsorted(stored, seeking)
            count = np.searchsorted(stored, seeking, side="right") - first
            total = np.cumsum(count)
            at = 0
            while at < len(count):  # some probes at a time, so a frequent segment needs no more memory
                to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
                n = count[at:to]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                found = np.repeat(first[at:to], n) + nth
                a, b = np.repeat(seeking_lines[at:to], n), stored_lines[found]
                apart = np.repeat(seeking_marks[at:to], n) ^ stored_marks[found]
                able = (np.bitwise_count(apart & np.uint64(0xFFFFFFFE)) <= 2 * edits) & (np.bitwise_count(apart >> np.uint64(32)) <= 4 * edits)
                pairs = np.column_stack([np.maximum(a, b), np.minimum(a, b)])[(a != b) & able]
                pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
                at = to

    return (lines.mapInArrow(keys, "key long, line_id long, sketch long").repartition("key").sortWithinPartitions("key")
            .mapInArrow(pair, "a long, b long").distinct())


def similar_lines(lines: DataFrame, edits: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs of different lines within ``edits``: ``a``, ``b`` (``lines``: ``line_id``, ``line``).

    If the shorter line has fewer than ``min_chars`` characters, half the edits are allowed,
    and none if it has fewer than half of ``min_chars``.

    If two texts are at most ``edits`` apart, one of ``edits + 1`` segments of the shorter
    one is whole in the other, close to its own place. Segments and such substrings meet by
    hash. Lines that share one but differ in too many letters are told apart there by their
    sketches, so a template with many fillings does not pair them all, and those of a frequent
    segment are divided among several tasks. Only the remaining
    pairs fetch their texts for the exact distance, by a shuffle at every size.
    """
    ship_package(lines.sparkSession)
    pairs = keep(_candidates(lines, edits, min_chars), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    texts = keep(lines.join(wanted.hint("merge"), F.col("line_id") == F.col("wanted"), "left_semi").dropDuplicates(["line_id"]), "line-texts")
    both = (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("text_a")), "a")
            .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("text_b")), "b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [within(x, y, allowed(min(len(x), len(y)), edits, min_chars)) for x, y in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.mapInArrow(verify, "a long, b long")


def near_duplicate_lines(docs: DataFrame, edits: int = 2, min_chars: int = MIN_CHARS) -> DataFrame:
    """For every line of every text: its class of near-equal lines, and whether it stays.

    Lines end at line feeds. Two lines are linked if they are equal, or if both have
    ``min_chars`` characters or more and are at most ``edits`` apart. In shorter lines so
    many edits make another word: from half of ``min_chars`` on, half the edits link them,
    and still shorter ones must be equal. Chains of links form a class, of which the line
    stays that comes first by ``doc_id`` and line number.

    Result: ``doc_id``, ``line_no`` (from 0), ``class_id``, ``links`` (different lines
    linked to it) and ``kept``. A null or empty text has one empty line; null ids come
    last; rows with equal ids share their places; an empty table gives no rows; other columns are
    ignored. Lines are told apart by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    each = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    each = each.withColumn("line_id", F.xxhash64("line"))
    long_lines = each.where(F.length("line") >= (min_chars + 1) // 2).select("line_id", "line")
    edges = keep(similar_lines(long_lines, edits, min_chars), "line-links")
    links = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classes = connected_components(edges).join(links, "node")
    placed = each.select("doc_id", "line_no", "line_id").join(classes, F.col("line_id") == F.col("node"), "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    place = F.struct(F.isnull("doc_id"), "doc_id", "line_no")
    first = placed.groupBy("class_id").agg(F.min(place).alias("first"))
    return placed.join(first, "class_id").select("doc_id", "line_no", "class_id", "links", (place == F.col("first")).alias("kept"))
