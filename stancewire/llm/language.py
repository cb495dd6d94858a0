"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stancewire.session import ship_package

UNDETERMINED = "und"
PROFILE = 300
LONGEST = 3
SPACE = ord(" ")
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to ``LONGEST`` characters of a whole text, and how often each occurs.

    Letters are lower case, and every run of other characters is one space. Single
    spaces are left out. A gram is its code points in 21 bits each.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes = np.where(letters()[codes], codes, SPACE)
    codes = np.concatenate([[SPACE], codes, [SPACE]])
    codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
    grams, found = codes, [codes[codes != SPACE]]
    for n in range(2, LONGEST + 1):
        grams = (grams[:-1] << 21) | codes[n - 1:]
        found.append(grams)
    if not len(found[0]):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(np.concatenate(found), return_counts=True)


def is_held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text, modulo ``folds``, is 0."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds == 0


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """Each language's most frequent n-grams: ``lang``, ``gram`` and ``place`` (from 0).

    Counts cover every text with a non-null ``lang``. Tasks add up their own rows before
    anything is shuffled. Ties go to the smaller gram.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting.setdefault(lang, []).append(gram_counts(text.as_py()))
            for lang, found in waiting.items():
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                totals = np.bincount(where, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(totals)], names=["lang", "gram", "n"])

    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place"))


class ProfileMatcher:
    """Learned profiles as arrays: the known grams and their place in each language."""

    def __init__(self, profiles: list, size: int) -> None:
        self.size = size
        self.langs = sorted({row.lang for row in profiles})
        self.grams = np.array(sorted({row.gram for row in profiles}), dtype=np.int64)
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, dtype=np.int64)
        at, index = dict(zip(self.grams.tolist(), range(len(self.grams)))), {x: i for i, x in enumerate(self.langs)}
        for row in profiles:
            self.places[index[row.lang], at[row.gram]] = row.place

    def match(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and 1 minus its share of the largest possible."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        own = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[:, at]
        distance = np.where(places < 0, self.size, abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (self.size * len(own)))


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from its text alone.

    A document's most frequent n-grams are compared with each language's: every gram costs
    the difference of its two places, or ``size`` where the language lacks it, and the
    language with the smallest sum wins (ties: the first by name). A text that is null or
    has no letter is ``und`` with score 0, as is every text if there are no profiles.

    ``profiles`` has at most ``size`` rows a language and is sent to every task. Existing
    columns of the new names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    matcher = spark.sparkContext.broadcast(ProfileMatcher(profiles.collect(), size))

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([matcher.value.match(t) for t in texts], columns=["lang", "score"])

    columns = [f"row.{c}" for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.select(F.struct("*").alias("row"), predict("text").alias("found")).select(
        *columns, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"))
