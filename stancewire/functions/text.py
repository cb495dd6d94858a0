"""Tokens, stop words and stems as column expressions.

Tokenising and stop-word removal are native expressions (whole-stage codegen); only the
Porter stemmer runs in Python, as an Arrow-batched UDF with a per-worker word cache.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from ..config import TOKEN_PATTERN
from . import porter


def tokens(text: Column) -> Column:
    """Maximal matches of the token pattern in the lower-cased text, in order, repeats kept.

    Lower-casing is per character with no Unicode normalisation. A null text gives an empty
    array.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def written_tokens(text: Column) -> Column:
    """Maximal matches of the token pattern in the text as written, each then lower-cased.

    A letter whose lower case is several characters, such as İ, thus never splits its word.
    """
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0), F.lower)


def post_text(title: Column, selftext: Column) -> Column:
    """Title and text of a post joined by one space, a null text read as empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(selftext, F.lit("")))


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """The standard English stop list that ships with Spark ML (181 lower-case words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def without_stop_words(toks: Column, stop_words=None) -> Column:
    """Drop stop words from a token array, keeping order and repeats of the rest."""
    words = list(default_stop_words() if stop_words is None else stop_words)
    if not words:
        return toks
    return F.filter(toks, lambda t: ~t.isin(words))


def _stem_array(values):
    if values is None:
        return None
    return [porter.stem(v) if v is not None else None for v in values]


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(arrays: pd.Series) -> pd.Series:
    """Porter stem of every token of every array (Arrow batches; words cached per worker)."""
    return arrays.map(_stem_array)


def stem_words(words) -> list[str]:
    """Stems of a small parameter list, such as the topic keywords."""
    return [porter.stem(w.lower()) for w in words]


def count_in(toks: Column, words) -> Column:
    """Number of tokens equal to one of ``words``."""
    return F.size(F.filter(toks, lambda t: t.isin(list(words))))
