"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Byte-pair encoding is slow beside everything else done to a text, and words repeat. Each
Python worker therefore remembers the ids of the words it has met. The remembered ids come
from the tokenizer itself, and are only used where words are encoded independently of
their neighbours; any other tokenizer file encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stancewire.session import ship_package

END_OF_DOCUMENT = 1
MAX_REMEMBERED = 400_000  # words per Python worker: about 100 MB
# Text that the tokenizer lower-cases and divides into runs of letters, single digits and runs of
# signs. Not part of it: the apostrophe, which has rules of its own, and "<", which begins special
# tokens.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:;=-@[-`{-~ \t\n\r]*")
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=-@[-`{-~]+")
# Byte-level vocabularies write the bytes that have no visible character as U+0100 and up.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
_encoders: dict[int, "TextEncoder"] = {}


def default_tokenizer() -> str:
    """The word-level byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def separates_words(spec: dict) -> bool:
    """Whether white space is dropped and every word ends in its own token.

    Then a text's ids are those of its white-space separated parts, one after the other.
    """
    def steps(part: dict | None, kind: str) -> list[dict]:
        return [] if not part else part[kind] if part["type"] == "Sequence" else [part]

    before = steps(spec.get("pre_tokenizer"), "pretokenizers")
    known = all(x["type"] in ("NFC", "Lowercase") or x["type"] == "Replace" and x["pattern"] == {"Regex": "\\s+"}
                for x in steps(spec.get("normalizer"), "normalizers"))
    return bool(known and spec["model"].get("end_of_word_suffix") and before and before[0]["type"] == "Split"
                and before[0]["behavior"] == "Removed" and before[0]["invert"]
                and "[\\p{L}]+|" in before[0]["pattern"].get("Regex", "")
                and before[0]["pattern"]["Regex"].endswith("|[^\\s\\p{L}\\p{N}]+"))


class Remembered(dict):
    """Ids by word, worked out when a word is first met and kept up to a bound."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        if len(self) < MAX_REMEMBERED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian bytes of token ids."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_word = separates_words(json.loads(spec))
        self.words = Remembered(self._word)
        self.parts = Remembered(self._part)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype)

    def _word(self, word: str) -> bytes:
        """The ids of one run, straight from the model: there is nothing left to normalise or divide."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return b"".join([token.id.to_bytes(self.dtype.itemsize, "little") for token in self.model.tokenize(word)])

    def _part(self, part: str) -> bytes:
        """The ids of text without white space."""
        return self._plain(part) if PLAIN.fullmatch(part) else self._ids(part).tobytes()

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, RUNS.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        if not self.by_word or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._ids(text)  # those are white space to str.split, not to the tokenizer
        found = self._plain(text) if PLAIN.fullmatch(text) else b"".join(map(self.parts.__getitem__, text.split()))
        return np.frombuffer(found, dtype=self.dtype)


def encoder(spec: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]


def release_encoder() -> None:
    """Free what the worker remembers; workers go on to later steps, which need the memory."""
    _encoders.clear()


def tokenizer_content(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_table(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document's ids with its place among the ids of its partition.

    Columns: ``doc_id``, ``part`` (the task's partition), ``before`` (ids of the
    partition's earlier rows), ``n_tokens`` and ``ids`` (array of int, ending in
    ``end_id``). Rows keep their order. A null text counts as empty.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(tokenizer_content(tokenizer or default_tokenizer()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, before = encoder(spec.value).encode, 0
        end = np.array([end_id], dtype=np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [np.append(encode_text(t), end) for t in rows["text"].to_pylist()]
                counts = np.array([len(x) for x in ids], dtype=np.int64)
                ends = np.cumsum(counts)
                values = np.concatenate(ids).astype(np.int32, copy=False)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(before + ends - counts), pa.array(counts), lists],
                    names=["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(encode, "doc_id long, part int, before long, n_tokens long, ids array<int>")


def part_offsets(table: DataFrame) -> list[int]:
    """Ids before each partition of a written token table: one number per partition."""
    totals = {row.part: row.total for row in
              table.groupBy("part").agg(F.sum("n_tokens").alias("total")).collect()}
    offsets, start = [], 0
    for part in range(max(totals, default=-1) + 1):
        offsets.append(start)
        start += totals.get(part, 0)
    return offsets


def global_start(offsets: list[int]):
    """Column: ids of all documents before this one in the whole table."""
    if not offsets:
        return F.col("before")
    return F.col("before") + F.element_at(F.lit(offsets).cast("array<long>"), F.col("part") + 1)
