"""The corpus jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from stancewire.llm import (backoff, clustering, codes, decontamination, exact, language, lines, mixing, neighbours, packing,
                            repeats, simhash, token_files)
from stancewire.llm.storage import read_table
from stancewire.session import scratch_path


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(~language.is_held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", language.is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), length=2048, as_bytes=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The similarity fingerprint of every document and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids in ORC files, and describe each document as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path)
    return packing.with_checksum(token_files.read_token_files(spark, path))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated or left out so that source sizes count by their square root."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left once strings of 400 bytes that repeat are removed."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well an n-gram model of the other documents predicts each document."""
    return backoff.score_documents(read_table(spark, root, "documents"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents with its class of lines at most two edits apart."""
    return lines.near_duplicate_lines(read_table(spark, root, "documents"))


def digest(numbers: np.ndarray) -> str:
    """SHA-256 of integers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster among 40, with the clusters' tightness and final centroids."""
    members, centroids = clustering.cluster_vectors(read_table(spark, root, "embeddings"), clusters=40, rounds=5)
    sums = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = spark.createDataFrame([(i, own, sum(sums.values()), digest(centroids[i])) for i, own in sums.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of ten words shared with benchmark items."""
    found = decontamination.find_test_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), length=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with what the compression loses on it and on its label."""
    found, books = codes.compress_vectors(read_table(spark, root, "embeddings"), parts=4, entries=256, rounds=4)
    shares = 16  # of each label, so that a frequent one is not joined in one task
    sums = found.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    sums = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("own_share"))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    return found.join(sums, F.col("label").eqNullSafe(F.col("own_label")) & (share == F.col("own_share"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
