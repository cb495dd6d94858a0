"""Topic relevance of posts: tokens, stop words, Porter stems and keyword matches.

Relevance is decided once per post (never per comment), and only the post's title and
text are read. Keywords are stemmed on the driver (a short parameter list); post tokens are
stemmed on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

from ..config import DEFAULT_KEYWORDS
from ..session import ship_package
from ..functions.text import post_text, stem_tokens, stem_words, tokens, without_stop_words, written_tokens


def tokenize_text(df: DataFrame, column: str, output: str = "tokens") -> DataFrame:
    """Add the lower-case word tokens of a text column (compounds with - or / kept whole)."""
    return df.withColumn(output, written_tokens(F.col(column)))


def tokenize_posts(posts: DataFrame, keys=("post_id",), find=written_tokens) -> DataFrame:
    """``post_id, tokens`` of title and text, lower-cased (``keys`` are carried along)."""
    return posts.select(*keys, find(post_text(F.col("title"), F.col("selftext"))).alias("tokens"))


def remove_stop_words(df: DataFrame, column: str = "tokens", stop_words=None) -> DataFrame:
    """Drop stop words from a token column, keeping order and repeats."""
    return df.withColumn(column, without_stop_words(F.col(column), stop_words))


def stem_corpus(df: DataFrame, column: str = "tokens", output: str = "stems") -> DataFrame:
    """Add the Porter stems of a token column (an Arrow-batched Python UDF)."""
    ship_package(df.sparkSession)
    return df.withColumn(output, stem_tokens(F.col(column)))


def post_stems(posts: DataFrame, stop_words=None, keys=("post_id",), find=written_tokens) -> DataFrame:
    """``post_id, stems``: stems of the non-stop-word tokens of each post."""
    toks = remove_stop_words(tokenize_posts(posts, keys, find), stop_words=stop_words)
    return stem_corpus(toks).select(*keys, "stems")


def _keyword_table(keywords, stem_keywords: bool):
    keywords = [k.lower() for k in keywords]
    targets = stem_words(keywords) if stem_keywords else keywords
    return list(zip(keywords, targets))


def matched_keywords(stems: Column, keywords=DEFAULT_KEYWORDS, stem_keywords: bool = True) -> Column:
    """The keywords that match one of the ``stems``, distinct and sorted."""
    hits = [F.when(F.array_contains(stems, target), F.lit(kw)) for kw, target in _keyword_table(keywords, stem_keywords)]
    return F.array_sort(F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull())))


def match_keywords(posts: DataFrame, keywords=DEFAULT_KEYWORDS, stem_keywords: bool = True,
                   stop_words=None, keys=("post_id",), find=written_tokens) -> DataFrame:
    """``post_id, relevant, matched``: which keywords match a stem of the post.

    ``find`` gives a text's tokens; ingestion looks for them in the lower-cased text.

    With ``stem_keywords`` a keyword matches when its stem equals a token's stem; without,
    the keyword itself must equal a token's stem (the original, stricter test).
    ``matched`` is distinct and sorted.
    """
    stems = post_stems(posts, stop_words, keys, find)
    matched = matched_keywords(F.col("stems"), keywords, stem_keywords)
    return stems.select(*keys, matched.alias("matched")).select(
        *keys, (F.size("matched") > 0).alias("relevant"), "matched")


def match_texts(df: DataFrame, column: str, keywords=DEFAULT_KEYWORDS, output: str = "matched") -> DataFrame:
    """Replace a text column by the keywords that match one of its words, both sides stemmed.

    Stemming changes only how a word ends: the stem's letters but the last two are the word's
    too. So only words that begin like a keyword's stem are sent to the stemmer.
    """
    begins = "|".join(sorted({re.escape(stem[:max(len(stem) - 2, 1)]) for _, stem in _keyword_table(keywords, True)}))
    likely = F.filter(without_stop_words(written_tokens(F.col(column))), lambda word: word.rlike(f"^(?:{begins})"))
    stems = stem_corpus(df.withColumn("_words", likely).drop(column), "_words", "_stems")
    return stems.withColumn(output, matched_keywords(F.col("_stems"), keywords)).drop("_words", "_stems")


def relevant_post_ids(posts: DataFrame, keywords=DEFAULT_KEYWORDS, stem_keywords: bool = True,
                      stop_words=None) -> DataFrame:
    """Ids of the posts whose comments ingestion collects."""
    return match_keywords(posts, keywords, stem_keywords, stop_words, find=tokens).where("relevant").select("post_id")


def filter_relevant(posts: DataFrame, keywords=DEFAULT_KEYWORDS, stem_keywords: bool = True) -> DataFrame:
    """Posts (all columns) that are on the topic."""
    flags = match_keywords(posts.select("post_id", "title", "selftext"), keywords, stem_keywords)
    return posts.join(flags.where("relevant").select("post_id"), "post_id", "left_semi")
