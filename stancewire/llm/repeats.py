"""Removing long passages that occur more than once, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.groups import whole_groups
from stancewire.llm.storage import keep
from stancewire.session import ship_package

GRAM = 32
BLOCK = 8
SLICE = 1 << 22  # window starts handled at once in a long text
SORTED_AT_ONCE = 2_000  # excerpts in one suffix array, unless one group has more
TEXTS_AT_ONCE = 1_000
SPOTS = "array<struct<anchor: long, excerpt: long, start: int, size: int, lead: int>>"


def suffix_array(text: list[int]) -> list[int]:
    """The order of a text's suffixes, in time linear in its length.

    Suffixes start in groups by first symbol. Groups are taken from the highest down. Each
    member looks for the nearest earlier suffix of a lower group; the prefix by which that
    one is known grows by the member's, so it moves up into a new group just above its own,
    higher the more members point to it. In the end a group holds the suffixes with the
    same longest Lyndon prefix. Suffixes then take their final places from the smallest on:
    each one places those whose Lyndon prefix ends where it begins, along the same pointers.
    """
    n = len(text)
    symbols = sorted(set(text))
    number = {symbol: i for i, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    above[-1:] = [-1] * bool(symbols)
    smaller, done, place, free = [-1] * n, bytearray(n), [0] * len(symbols), n
    now = len(symbols) - 1
    while now >= 0:
        raised: dict[tuple[int, int], list[int]] = {}
        target, times, size = -1, 0, 0
        for i in members[now]:
            if group[i] != now:
                continue  # has moved up
            size += 1
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            done[i] = 1
            if p == target:
                times += 1
            else:
                if target >= 0:
                    raised.setdefault((group[target], times), []).append(target)
                target, times = p, 1
        if target >= 0:
            raised.setdefault((group[target], times), []).append(target)
        members[now] = []
        free -= size
        place[now] = free
        under, last = -1, -1
        for (old, _), moved in sorted(raised.items()) if len(raised) > 1 else raised.items():
            last = last if old == under else old
            under, new = old, len(members)
            members.append(moved)
            place.append(0)
            below.append(last)
            above.append(above[last])
            below[above[last]] = new
            above[last] = new
            last = new
            for p in moved:
                group[p] = new
        now = below[now]
    order, placed = [0] * n, bytearray(n)
    for at in range(-1, n):
        i = (n if at < 0 else order[at]) - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[place[g]] = i
            place[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``GRAM`` neighbouring bytes."""
    values, factor, reach = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while reach < GRAM:
        values = values[:-reach] * np.uint64(factor) + values[reach:]
        factor, reach = factor * factor % 2**64, 2 * reach
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def anchored_excerpts(text: bytes, length: int) -> list[tuple[int, int, int, int, int]]:
    """Divide a text's windows of ``length`` bytes by their anchor.

    A window's anchor is its gram with the smallest hash, the leftmost of equals, so equal
    windows have equal anchors at the same place. Neighbouring windows with the same anchor
    form an excerpt: (hash of the anchor, hash of the excerpt, start, size, bytes before the
    anchor).
    """
    found, data = [], np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(text) - length + 1, SLICE):
        hashes = gram_hashes(data[at: at + SLICE + length - 1])
        ranked = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_min(ranked, length - GRAM + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        ends = np.append(starts[1:], len(anchors)) + length - 1
        where = anchors[starts]
        for h, s, e, p in zip(hashes[where].view(np.int64).tolist(), (starts + at).tolist(), (ends + at).tolist(), (where + at).tolist()):
            found.append((h, xxhash.xxh3_64_intdigest(text[s:e]) - 2**63, s, e - s, p - s))
    return found


def repeated_windows(excerpts: list[bytes], leads: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each excerpt, the starts of windows that occur at least twice among all excerpts.

    Excerpts are read as 8-byte symbols counted from their anchors, so equal windows have
    equal symbols. The suffix array of all symbols brings together places that share all
    symbols which a window surely covers; the bytes at its two ends then decide.
    """
    full = length // BLOCK - 1
    sizes = np.array([len(x) for x in excerpts], dtype=np.int64)
    first = np.asarray(leads, dtype=np.int64) % BLOCK
    symbols = (sizes - first) // BLOCK
    pad = length + 2 * BLOCK
    offsets = np.cumsum(sizes + pad) - sizes  # each excerpt has that many zeros before it
    data = np.frombuffer(b"".join(b"\0" * pad + x for x in excerpts) + b"\0" * pad, dtype=np.uint8)
    words = np.lib.stride_tricks.as_strided(data[: len(data) - 7].view(np.uint8), (len(data) - 7, 8), (1, 1))
    owner = np.repeat(np.arange(len(sizes)), symbols + 1)  # one separator after each excerpt
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(symbols + 1) - symbols - 1, symbols + 1)
    at = offsets[owner] + first[owner] + nth * BLOCK

    def value(positions: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(words[positions]).view(">u8").ravel().astype(np.uint64)

    _, text = np.unique(value(at), return_inverse=True)
    text = np.where(nth < symbols[owner], text + 1, 0)
    order = np.array(suffix_array(text.tolist()), dtype=np.int64)
    order = order[nth[order] + full <= symbols[owner[order]]]
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for step in range(full):
        rest = np.flatnonzero(same)
        same[rest] = text[order[rest] + step] == text[order[rest + 1] + step]
    shared = np.cumsum(np.append(True, ~same)) if len(order) else np.empty(0, np.int64)
    before, after = value(at[order] - BLOCK), value(at[order] + full * BLOCK)
    found: list[list[np.ndarray]] = [[] for _ in excerpts]
    for lead in range(BLOCK):
        start = first[owner[order]] + nth[order] * BLOCK - lead
        fits = np.flatnonzero((start >= 0) & (start + length <= sizes[owner[order]]))
        ends = after[fits] if not lead else (before[fits] << np.uint64(8 * (BLOCK - lead))) | (after[fits] >> np.uint64(8 * lead))
        by = np.lexsort((ends, shared[fits]))
        fits, ends = fits[by], ends[by]
        if not len(fits):
            continue
        new = np.append(True, (ends[1:] != ends[:-1]) | (shared[fits][1:] != shared[fits][:-1]))
        total = np.add.reduceat(copies[owner[order[fits]]], np.flatnonzero(new))
        again = fits[total[np.cumsum(new) - 1] > 1]
        by_owner = np.argsort(owner[order[again]], kind="stable")
        owners = owner[order[again]][by_owner]
        for part in np.split(by_owner, np.flatnonzero(owners[1:] != owners[:-1]) + 1):
            if len(part):
                found[owner[order[again[part[0]]]]].append(start[again[part]])
    return [np.sort(np.concatenate(x)) if x else np.empty(0, np.int64) for x in found]


def _excerpts_of_texts(docs: DataFrame, length: int) -> DataFrame:
    """``text_key``, ``doc_id`` and the excerpts of every text of at least ``length`` bytes."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["anchor", "excerpt", "start", "size", "lead"]
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            spots = [anchored_excerpts(t.as_py(), length) for t in batch["data"]]
            columns = np.array([s for own in spots for s in own], dtype=np.int64).reshape(-1, 5)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            values = pa.StructArray.from_arrays([pa.array(columns[:, i]).cast(k) for i, k in enumerate(kinds)], fields)
            ends = np.cumsum([0] + [len(s) for s in spots]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["text_key"], batch["doc_id"], pa.ListArray.from_arrays(ends, values)],
                                             names=["text_key", "doc_id", "spots"])

    return docs.where(F.octet_length("data") >= length).mapInArrow(divide, f"text_key binary, doc_id long, spots {SPOTS}")


def _repeated_in_excerpts(texts: DataFrame, length: int) -> DataFrame:
    """Cut the wanted excerpts out of their texts, gather them by anchor and find repeated windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                wanted, data = part["wanted"].flatten(), part["data"]
                sizes = np.diff(part["wanted"].offsets.to_numpy())
                starts, ends = wanted.field("start").to_numpy(), wanted.field("size").to_numpy()
                pieces, n = [], 0
                for row, size in enumerate(sizes.tolist()):
                    text = data[row].as_py()
                    pieces += [text[s:s + e] for s, e in zip(starts[n:n + size].tolist(), ends[n:n + size].tolist())]
                    n += size
                yield pa.RecordBatch.from_arrays(
                    [wanted.field(c) for c in ("anchor", "excerpt", "size", "lead", "copies")] + [pa.array(pieces, pa.binary())],
                    names=["anchor", "excerpt", "size", "lead", "copies", "data"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", SORTED_AT_ONCE):
            windows = repeated_windows(table["data"].to_pylist(), table["lead"].to_numpy(), table["copies"].to_numpy(), length)
            row, first, last = [], [], []
            for i, starts in enumerate(windows):
                if len(starts):
                    gaps = np.flatnonzero(np.diff(starts) > 1)
                    begin, end = starts[np.append(0, gaps + 1)].tolist(), starts[np.append(gaps, len(starts) - 1)].tolist()
                    row += [i] * len(begin)
                    first += begin
                    last += end
            chosen = table.take(pa.array(row, pa.int64()))
            yield from pa.table({**{c: chosen[c] for c in ("anchor", "excerpt", "size", "lead")},
                                 "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32())}).to_batches()

    excerpts = texts.mapInArrow(cut, "anchor long, excerpt long, size int, lead int, copies long, data binary")
    return excerpts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        find, "anchor long, excerpt long, size int, lead int, first int, last int")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are their UTF-8 bytes. Elsewhere is any other place in any row, the same text
    included; a repeat may overlap itself but does not cross texts. All occurrences go, the
    first one too.

    Every window of ``length`` bytes belongs to an anchor that its content alone chooses, so
    equal windows share their anchor. Anchors that occur once rule out most of the corpus
    from their hashes alone, and an anchor whose excerpts are all equal repeats with the
    whole excerpt. The excerpts around the others are reduced to different ones with a count,
    gathered by anchor, and searched with suffix arrays; what is found then returns to every
    text that holds the excerpt.

    Result: ``doc_id``, ``n_bytes``, ``spans`` (the removed runs as ``start`` and ``end``,
    apart and in order) and ``kept`` (the other bytes). A null text counts as empty; null and
    repeated ids keep their rows; an empty table gives no rows; other columns are ignored.
    ``length`` is a multiple of 8, and at least 40.
    """
    if length % BLOCK or length < GRAM + BLOCK:
        raise ValueError(f"length must be a multiple of {BLOCK} and at least {GRAM + BLOCK}")
    ship_package(docs.sparkSession)
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("data"), F.unhex(F.md5(data)).alias("text_key"))
    kind = ["anchor", "excerpt", "size", "lead"]
    each = keep(_excerpts_of_texts(rows, length), "excerpts").select("text_key", "doc_id", F.inline("spots"))
    again = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("excerpt") == F.max("excerpt")).alias("whole")).where("n > 1").drop("n")
    found = keep(each.join(again, "anchor"), "shared-excerpts")
    whole, shared = found.where("whole"), found.where("not whole")
    one = F.min(F.struct("text_key", "doc_id", "start")).alias("one")
    wanted = (shared.groupBy(*kind).agg(F.count(F.lit(1)).alias("copies"), one)
              .groupBy(F.col("one.text_key").alias("text_key"), F.col("one.doc_id").alias("owner"))
              .agg(F.collect_list(F.struct(*kind, "copies", F.col("one.start").alias("start"))).alias("wanted")))
    texts = rows.join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("owner"))).select("data", "wanted")
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    spans = (shared.select("text_key", "start", *kind).join(_repeated_in_excerpts(texts, length).distinct(), kind).select("text_key", span.alias("span"))
             .union(whole.select("text_key", F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
             .groupBy("text_key").agg(F.collect_set("span").alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans_out, kept = [], [], []
            for text, found in zip(batch["data"], batch["found"].to_pylist()):
                text, merged = text.as_py(), []
                for start, end in sorted((x["start"], x["end"]) for x in found or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                cuts = [0, *(x for m in merged for x in m), len(text)]
                sizes.append(len(text))
                spans_out.append([{"start": s, "end": e} for s, e in merged])
                kept.append(b"".join(text[s:e] for s, e in zip(cuts[::2], cuts[1::2])))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans_out, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(spans, "text_key", "left").select("doc_id", "data", "found").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
