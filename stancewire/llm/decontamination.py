"""Finding passages of test sets in training texts by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.storage import keep
from stancewire.session import ship_package

PIECE_WORDS = 10_000  # of an item that are looked up together
BLOCK_BYTES = 8_000_000  # of item text that are sent to every task at a time
TEXT_BYTES = 1_000_000  # of documents that are searched at a time
TEXT_WORDS = 200_000
# ASCII letters as lower case; digits and all bytes of other characters as they are; the rest separates words
WORD_BYTES = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
SPANS = "array<struct<start: long, end: long>>"


def words(text: bytes) -> list[bytes]:
    """A text's words: runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return text.translate(WORD_BYTES).split()


def parts_of(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end between words."""
    text, at = text.translate(WORD_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + TEXT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def runs(numbers: np.ndarray, size: int) -> list[np.ndarray]:
    """All runs of ``size`` numbers in a row: their first numbers, their second ones, and so on."""
    count = max(0, len(numbers) - size + 1)
    return [numbers[i:i + count] for i in range(size)]


def hashes(columns: list[np.ndarray] | np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of numbers, given as ``runs`` gives them."""
    found = np.full(len(columns[0]), seed, dtype=np.uint64)
    for column in columns:
        found += column.astype(np.uint64)
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def winnowed(values: np.ndarray, window: int) -> np.ndarray:
    """Places whose value is the smallest of some ``window`` values in a row.

    What is chosen within a window depends on that window alone, so two texts that share
    one choose the same places in it.
    """
    count = len(values) - window + 1
    if count < 1:
        return np.arange(0)
    least = np.minimum.reduce([values[i:i + count] for i in range(window)])
    around = np.concatenate([np.zeros(window - 1, values.dtype), least, np.zeros(window - 1, values.dtype)])
    return np.flatnonzero(values == np.maximum.reduce([around[i:i + len(values)] for i in range(window)]))


class Windows:
    """The different windows of ``size`` words in a block of items, with the items that hold each."""

    def __init__(self, pieces: list[tuple[int, np.ndarray]], size: int) -> None:
        self.size, self.anchor = size, (size + 1) // 2
        ids = np.concatenate([x for _, own in pieces for x in (own, np.zeros(1, np.int32))])
        item = np.repeat([i for i, _ in pieces], [len(own) + 1 for _, own in pieces])
        inside = np.flatnonzero(np.all(runs(ids, size), axis=0))
        self.seed, self.ids = 0, ids
        while True:  # a seed under which different windows have different hashes
            self.keys, first, which = np.unique(hashes(runs(ids, size), self.seed)[inside], return_index=True, return_inverse=True)
            self.starts = inside[first]
            if all((ids[inside + i] == ids[self.starts[which] + i]).all() for i in range(size)):
                break
            self.seed += 1
        pairs = np.unique(np.column_stack([which, item[inside]]), axis=0)
        self.items, self.ends = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.keys)), side="right")
        grams = hashes(runs(ids, self.anchor))
        chosen = winnowed(grams, size - self.anchor + 1)
        self.anchors = np.unique(grams[chosen[np.all(runs(ids, self.anchor), axis=0)[chosen]]])

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in the words ``ids``, and which they are.

        Only the winnowed fingerprints are looked up. Each hit is extended to all windows
        around it, whose words are compared one by one.
        """
        grams = hashes(runs(ids, self.anchor))
        chosen = winnowed(grams, self.size - self.anchor + 1)
        chosen = chosen[self.anchors[np.searchsorted(self.anchors, grams[chosen]).clip(max=len(self.anchors) - 1)] == grams[chosen]]
        starts = np.unique(chosen[:, None] - np.arange(self.size - self.anchor + 1))
        starts = starts[(starts >= 0) & (starts <= len(ids) - self.size)]
        around = ids[starts[:, None] + np.arange(self.size)]
        keys = hashes(around.T, self.seed)
        which = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        same = (self.ids[self.starts[which][:, None] + np.arange(self.size)] == around).all(axis=1)
        return starts[same], which[same]

    def holders(self, which: np.ndarray) -> np.ndarray:
        """The items that hold any of the windows ``which``."""
        return np.unique(np.concatenate([self.items[self.ends[i - 1] if i else 0:self.ends[i]] for i in np.unique(which)]))


class Items:
    """A block of test items that texts are searched for."""

    def __init__(self, rows: list[tuple[str, bytes]], length: int) -> None:
        self.names = sorted({name for name, _ in rows})
        number = {name: i for i, name in enumerate(self.names)}
        self.vocabulary: dict[bytes, int] = {}
        sizes: dict[int, list] = {}
        for name, text in rows:
            own = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.split()], dtype=np.int32)
            sizes.setdefault(min(length, len(own)), []).append((number[name], own))
        self.tables = [Windows(pieces, size) for size, pieces in sizes.items()]

    def word_ids(self, text: bytes | None) -> np.ndarray:
        """The number of each word of a text; 0 for words that no item has."""
        found = [np.fromiter(map(self.vocabulary.get, part.split(), repeat(0)), np.int32) for part in parts_of(text or b"")]
        return np.concatenate(found) if found else np.zeros(0, np.int32)

    def search(self, texts: list[np.ndarray]) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """For each text that holds a window of an item: the words covered, and the items' names."""
        # a word that no item has keeps the texts apart
        ids = np.concatenate([x for own in texts for x in (own, np.zeros(1, np.int32))])
        begins = np.cumsum([0] + [len(own) + 1 for own in texts])
        found: dict[int, tuple[list, set]] = {}
        for table in self.tables:
            for at in range(0, len(ids), TEXT_WORDS):
                starts, which = table.find(ids[at:at + TEXT_WORDS + table.size - 1])
                starts += at
                text = np.searchsorted(begins, starts, side="right") - 1
                cuts = np.flatnonzero(np.diff(text)) + 1
                for own, kinds in zip(np.split(starts, cuts), np.split(which, cuts)) if len(starts) else ():
                    i = int(np.searchsorted(begins, own[0], side="right")) - 1
                    spans, names = found.setdefault(i, ([], set()))
                    gaps = np.flatnonzero(np.diff(own) > table.size) + 1
                    spans += [(int(s[0] - begins[i]), int(s[-1] + table.size - begins[i])) for s in np.split(own, gaps)]
                    names.update(self.names[x] for x in table.holders(kinds))
        return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that meet or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_pieces(items: DataFrame, length: int) -> DataFrame:
    """Items as pieces of bounded length, each window of ``length`` words in one of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"].cast(pa.binary())):
                own = words(text.as_py())
                starts = range(0, max(1, len(own) - length + 1), PIECE_WORDS) if own else ()
                pieces = [b" ".join(own[at:at + PIECE_WORDS + length - 1]) for at in starts]
                if pieces:
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(pieces)), pa.array(pieces)], names=["name", "words"])

    rows = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    return rows.mapInArrow(cut, "name string, words binary").distinct()


def find_test_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Which words of every document also stand in test ``items`` (``item_id``, ``text``).

    Words are compared without regard to ASCII case and to signs between them. A passage
    counts from ``length`` words in a row; an item of fewer words counts as a whole. From
    every such run, items and documents choose the smallest hashes of half as many words;
    documents look up theirs among the items', and hits are extended and compared in full.
    No shared passage is missed, since both sides choose alike.

    Items are sent to the tasks in blocks of about ``BLOCK_BYTES``. Documents are never
    shuffled: they are read once, and once more for each further block.

    Result, one row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (first word and the
    one after the last, from 0, ascending and apart) and ``items`` (the ids found, as strings,
    sorted). Null and empty texts have no words; items without words are never found; items
    with equal ids count as one, and so do those without an id, named by an empty string.
    Empty tables work; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = keep(item_pieces(items, length), "test-items")
    size = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, n_words long, spans {SPANS}, items array<string>"

    def searched(rows: DataFrame, block: int) -> DataFrame:
        own = pieces.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Items([(r.name, bytes(r.words)) for r in own], length))
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = np.cumsum(batch["size"].to_numpy())
                cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
                for at, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    part = batch.slice(at, end - at)
                    texts = [sent.value.word_ids(t) for t in part["text"].to_pylist()] if part.num_rows else []
                    found = sent.value.search(texts) if texts else {}
                    spans, names = part["spans"].to_pylist(), part["items"].to_pylist()
                    for i, (own_spans, own_names) in found.items():
                        before = [(s["start"], s["end"]) for s in spans[i]]
                        spans[i] = [{"start": s, "end": e} for s, e in merged(before + own_spans)]
                        names[i] = sorted(own_names.union(names[i]))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.nulls(len(texts), pa.binary()) if last else part["text"], pa.array([len(t) for t in texts], pa.int64()),
                         pa.array(spans, part["spans"].type), pa.array(names, pa.list_(pa.string()))],
                        names=["doc_id", "text", "n_words", "spans", "items"])

        return rows.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).mapInArrow(search, schema)

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.array().cast(SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        found = searched(found, block)
        if block < blocks - 1:
            found = keep(found, "searched-documents").drop("n_words")
    return found.drop("text")
