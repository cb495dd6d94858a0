"""Scoring documents with an n-gram language model of the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stancewire.llm.groups import bounds, whole_groups
from stancewire.llm.storage import keep
from stancewire.llm.tokens import END_OF_DOCUMENT, default_tokenizer, encoder, release_encoder, tokenizer_content
from stancewire.session import ship_package

ORDER = 3
BACKOFF = 0.4
BITS = 21  # of a token id within the key of an n-gram
CHUNK_TOKENS = 1_500_000
SHARE_TOKENS = 4_000_000  # of the corpus for each table of counts


class Grams(NamedTuple):
    """The n-grams of one order in a chunk: the different ones in ascending order, and each place's."""

    at: np.ndarray  # places where one ends
    number: np.ndarray  # which of the different ones that is
    own: np.ndarray  # how often its document has it
    keys: np.ndarray  # token ids of the different ones, plus one, in BITS bits each
    times: np.ndarray  # how often the chunk has each


def numbered(codes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number the different ``codes`` in ascending order.

    Returns each place's number, how often its document has that code, the first place of each
    number and how often it occurs. The ``document`` numbers ascend.
    """
    width = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + width < 64:  # sorting codes and places as one number is far faster
        codes = np.sort(codes << width | np.arange(len(codes)))
        at = (codes & ((1 << width) - 1)).astype(np.int32)
        codes >>= width
    else:
        at = np.argsort(codes, kind="stable")
        codes = codes[at]
    starts = bounds(codes)[: len(codes) + 1]
    number, own = np.empty(len(codes), np.int32), np.empty(len(codes), np.int32)
    times = np.diff(starts)
    number[at] = np.repeat(np.arange(len(times), dtype=np.int32), times)
    owner = document[at]
    changes = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    runs = np.diff(np.concatenate([[0], np.flatnonzero(changes) + 1, [len(codes)]]))
    own[at] = np.repeat(runs, runs)
    return number, own, at[starts[:-1]], times


def grams(ids: np.ndarray, sizes: np.ndarray) -> Iterator[Grams]:
    """The n-grams of each order; ``ids`` are the documents of a chunk in a row, ``sizes`` their lengths."""
    document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    place = places(sizes)
    token = before = None
    for order in range(1, ORDER + 1):
        at = np.flatnonzero(place >= order - 1).astype(np.int32)
        codes = ids.astype(np.int64) if order == 1 else before[at - 1] * (np.int64(token.max()) + 1) + token[at]
        number, own, first, times = numbered(codes, document[at])
        keys = sum((ids[at[first] - back].astype(np.int64) + 1) << (BITS * back) for back in range(order))
        before = np.zeros(len(ids), np.int64)
        before[at] = number
        token = before if order == 1 else token
        yield Grams(at, number, own, keys, times)


def places(sizes: np.ndarray) -> np.ndarray:
    """The place of each token in its document."""
    return np.arange(sizes.sum(), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)


def unpacked(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's ids and the lengths of its documents."""
    sizes = batch["sizes"][row].values.to_numpy().astype(np.int64)
    width = batch["width"][row].as_py()
    return np.frombuffer(pa.decompress(batch["ids"][row].as_buffer(), int(sizes.sum()) * width, "zstd"), f"<u{width}"), sizes


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed as all their first bytes, then all their second ones, and so on.

    Most high bytes are 0, and in a row they take nearly no room.
    """
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def from_packed(data: bytes, length: int, dtype: str) -> np.ndarray:
    """The ``length`` numbers that ``packed`` wrote."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, length * width, "zstd"), np.uint8).reshape(width, -1)
    return planes.T.copy().view(dtype).ravel()


def by_share(keys: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts sorted different keys share by share, the shares that have any, and their bounds."""
    share = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shares)
    share = share.astype(np.min_scalar_type(shares))
    order = np.argsort(share, kind="stable")
    ends = bounds(share[order])
    return order, share[order][ends[:-1]], ends


def chunk_scores(found: list[Grams], sizes: np.ndarray, totals: np.ndarray, corpus_tokens: int) -> np.ndarray:
    """The summed log score of each document, from the corpus ``totals`` of the chunk's different n-grams."""
    steps = np.minimum(ORDER - 1, places(sizes))
    powers = BACKOFF ** np.arange(ORDER)
    context = np.repeat(corpus_tokens - sizes, sizes)
    chance = powers[steps] / np.maximum(context, 1)  # a token that no other document has counts as seen once
    start = 0
    for order, (at, number, own, keys, _) in enumerate(found, 1):
        elsewhere = np.zeros(len(steps), dtype=np.int64)
        elsewhere[at] = totals[start:start + len(keys)][number] - own
        start += len(keys)
        seen = np.flatnonzero(elsewhere)
        chance[seen] = powers[steps[seen] - (order - 1)] * elsewhere[seen] / context[seen - (order > 1)]
        context = elsewhere
    return np.add.reduceat(np.log(chance), np.cumsum(sizes) - sizes)


def score_documents(docs: DataFrame, tokenizer: str | None = None, shares: int | None = None) -> DataFrame:
    """Score every document by how well the other documents predict its tokens.

    Each token gets the relative frequency of its longest n-gram (up to three tokens) that
    occurs in another document, times 0.4 for every shorter step taken. Counts cover all
    documents; a document's own are taken off, so it does not vouch for itself.

    Documents are handled in chunks of some million tokens. Each chunk sends its different
    n-grams with their counts to ``shares`` tables by hash (default: one for every four
    million tokens of the corpus, so that none outgrows a task); each table adds up what it
    receives and answers every chunk. A frequent n-gram is thus one entry per chunk.

    Result: ``doc_id``, ``n_tokens`` (with the end token), ``log_score`` (the sum) and
    ``mean_log_score``. Null and empty texts are their end token alone; repeated rows are
    scored each; null ids stay; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(tokenizer_content(tokenizer or default_tokenizer()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, names, texts, tokens, number = encoder(spec.value).encode, [], [], 0, 0
        end = np.array([END_OF_DOCUMENT], dtype=encoder(spec.value).dtype)

        def chunk(part: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([part << 32 | number]), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                "width": pa.array([end.itemsize], pa.int32()),
                "ids": pa.array([pa.compress(np.concatenate(texts).tobytes(), "zstd", asbytes=True)], pa.binary())})

        for batch in batches:
            part = batch["part"][0].as_py() if batch.num_rows else 0
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                names.append(name)
                texts.append(np.append(encode_text(text.as_py()), end))
                tokens += len(texts[-1])
                if tokens >= CHUNK_TOKENS:
                    yield chunk(part)
                    names, texts, tokens, number = [], [], 0, number + 1
        release_encoder()
        if texts:
            yield chunk(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, times = map(np.concatenate, zip(*((g.keys, g.times.astype("<i4")) for g in grams(*unpacked(batch, row)))))
                order, filled, ends = by_share(keys, shares)
                keys, times = keys[order], times[order]
                for share, start, end in zip(filled, ends[:-1], ends[1:]):
                    yield pa.RecordBatch.from_pydict({
                        "share": pa.array([share], pa.int32()), "chunk": batch["chunk"].slice(row, 1), "n": pa.array([end - start], pa.int32()),
                        "grams": pa.array([packed(np.diff(keys[start:end], prepend=0))], pa.binary()),
                        "times": pa.array([packed(times[start:end])], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "share", 1):
            for group in np.split(np.arange(table.num_rows), bounds(table["share"].to_numpy())[1:-1]):
                yield from add_up(table.slice(group[0], len(group))).to_batches()

    def add_up(table: pa.Table) -> pa.Table:
        # keys come as differences, which are small and compress well
        sizes = table["n"].to_pylist()
        keys = np.concatenate([np.cumsum(from_packed(x.as_buffer(), n, "<i8")) for x, n in zip(table["grams"], sizes)])
        times = np.concatenate([from_packed(x.as_buffer(), n, "<i4") for x, n in zip(table["times"], sizes)])
        order = np.argsort(keys)
        starts = bounds(keys[order])
        totals = np.empty(len(keys), dtype=np.int64)
        totals[order] = np.repeat(np.add.reduceat(times[order], starts[:-1], dtype=np.int64), np.diff(starts))
        answers = [packed(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": table["chunk"], "share": table["share"], "totals": pa.array(answers, pa.binary())})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes = unpacked(batch, row)
                found = list(grams(ids, sizes))
                order, _, ends = by_share(np.concatenate([g.keys for g in found]), shares)
                answers = sorted(zip(batch["answers"][row].values.field("share").to_pylist(), batch["answers"][row].values.field("totals")),
                                 key=lambda x: x[0])
                totals = np.empty(len(order), dtype=np.int64)
                totals[order] = np.concatenate([from_packed(x.as_buffer(), n, "<i8") for (_, x), n in zip(answers, np.diff(ends))])
                logs = chunk_scores(found, sizes, totals, corpus_tokens)
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values, pa.array(sizes), pa.array(logs), pa.array(logs / sizes)],
                                                 names=["doc_id", "n_tokens", "log_score", "mean_log_score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.spark_partition_id().alias("part"))
    chunks = keep(rows.mapInArrow(encode, "chunk long, doc_ids array<long>, sizes array<int>, width int, ids binary"), "chunks")
    corpus_tokens = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size))).first()[0] or 0
    shares = shares or -(-corpus_tokens // SHARE_TOKENS) or 1
    counted = chunks.select("chunk", "sizes", "width", "ids").mapInArrow(count, "share int, chunk long, n int, grams binary, times binary")
    answers = (counted.repartition("share").sortWithinPartitions("share").mapInArrow(answer, "chunk long, share int, totals binary")
               .groupBy("chunk").agg(F.collect_list(F.struct("share", "totals")).alias("answers")))
    return chunks.join(answers, "chunk").select("doc_ids", "sizes", "width", "ids", "answers").mapInArrow(
        score, "doc_id long, n_tokens long, log_score double, mean_log_score double")
