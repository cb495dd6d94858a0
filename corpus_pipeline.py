"""From raw documents to packed training sequences, one stage after the other.

Every stage reads all that its predecessor kept, as a written table, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stancewire.llm import exact, language, mixing, packing, simhash
from stancewire.llm.storage import keep, read_table


# Texts in a language without a profile, or in none, score less (Greek 0, random letters 0.16,
# Polish 0.28); the least score of 60,000 documents in languages with a profile was 0.33.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that labelled documents have.

    Their profiles are learned from the labelled documents. Null texts, and those without
    letters, go. Without any labelled text to learn from, all documents that have letters
    stay. Repeated rows are judged alike, and an empty table stays empty.
    """
    labelled, has_letters = docs.where(~language.is_held_out()), docs["text"].rlike(r"\p{L}")
    if labelled.where(docs["lang"].isNotNull() & has_letters).isEmpty():
        return docs.where(has_letters)
    profiles = language.learn_profiles(labelled)
    found = language.identify_languages(docs.select(F.struct("*").alias("row"), "text"), profiles)
    known = (found["lang_pred"] != language.UNDETERMINED) & (found["lang_score"] >= LEAST_SCORE)
    return found.where(known).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, that with the smallest id; null texts count as empty."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts with close fingerprints, that with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less; null is a source of its own."""
    return mixing.mix_sources(docs, number=None)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the corpus into sequences of 2,048 tokens; repeated documents are packed each time."""
    return packing.pack_documents(docs, length=2048)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
