"""Stance labelling on the executors: context, prompt, scorer, arg-max.

A scorer turns rows with ``title, post, comment`` and ``prompt`` into a ``label`` column.
Three kinds plug in: the built-in lexicon (native expressions, stays in whole-stage
codegen), a fitted Spark ML pipeline, or a caller's ONNX transformer run in Arrow batches.
A scorer failure fails the task; nothing is labelled by an error message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..config import LABELS, LEXICON
from ..functions.labels import argmax_label, context_post, context_title, prompt
from ..functions.text import count_in, tokens


def build_context(df: DataFrame) -> DataFrame:
    """Add ``title, post, comment`` from a comment message's fields.

    Null title, thread text or parent read as empty; the post always carries the ``". "``
    separator. The body is taken as it is (invalid messages are rejected earlier).
    """
    return df.withColumns({
        "title": context_title(F.col("submission_title")),
        "post": context_post(F.col("submission_text"), F.col("parent_content")),
        "comment": F.col("body"),
    })


def build_prompt(df: DataFrame) -> DataFrame:
    """Add ``prompt`` from ``title, post, comment``."""
    return df.withColumn("prompt", prompt(F.col("title"), F.col("post"), F.col("comment")))


class LexiconScorer:
    """Counts the prompt's tokens in each label's word list; the highest count wins and
    ties go to the earlier label."""

    def __init__(self, lexicon=LEXICON, labels=LABELS):
        self.lexicon = lexicon
        self.labels = labels

    def label(self, df: DataFrame) -> DataFrame:
        counts = [f"_lexicon_{i}" for i in range(len(self.lexicon))]
        # Tokens are computed once per row; each count reads the same array.
        toks = df.withColumn("_tokens", tokens(F.col("prompt")))
        counted = toks.withColumns({name: count_in(F.col("_tokens"), words)
                                    for name, words in zip(counts, self.lexicon)})
        labelled = counted.withColumn("label", argmax_label([F.col(c) for c in counts], self.labels))
        return labelled.drop("_tokens", *counts)


def with_lexicon_counts(df: DataFrame, text: Column, output: str, lexicon=LEXICON) -> DataFrame:
    """Add ``output``: per label, how many tokens of ``text`` are in its word list."""
    toks = df.withColumn("_lexicon_tokens", tokens(text))
    counts = F.array(*[count_in(F.col("_lexicon_tokens"), words) for words in lexicon])
    return toks.withColumn(output, counts).drop("_lexicon_tokens")


def thread_text(title: Column, selftext: Column) -> Column:
    """Title and thread text as one string whose tokens are those of both prompt parts."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit("\n"), F.coalesce(selftext, F.lit("")))


def reply_text(parent_content: Column, body: Column) -> Column:
    """Parent reply and body as one string whose tokens are those of both prompt parts."""
    return F.concat(F.coalesce(parent_content, F.lit("")), F.lit("\n"), body)


def label_from_counts(df: DataFrame, parts: list[str], labels=LABELS) -> DataFrame:
    """Add ``label`` from per-part lexicon count arrays.

    Prompt tokens never cross the fixed separators between title, thread text, parent and
    body, so the prompt's counts are the sums of its parts' counts. A thread's counts can
    then be computed once per post instead of once per comment.
    """
    total = [sum([F.get(F.col(p), i) for p in parts[1:]], F.get(F.col(parts[0]), i)) for i in range(len(labels))]
    return df.withColumn("label", argmax_label(total, labels))


def label_comments(df: DataFrame, scorer=None) -> DataFrame:
    """Context, prompt and label for comment messages; the helper columns are dropped."""
    scorer = scorer or LexiconScorer()
    labelled = scorer.label(build_prompt(build_context(df)))
    return labelled.drop("title", "post", "comment", "prompt")


def score_prompts(df: DataFrame, scorer) -> DataFrame:
    """Add ``logits`` from a scorer that produces them (Spark ML or ONNX), prompts in ``prompt``."""
    return scorer.logits(df)


def decode_labels(df: DataFrame, logits_col: str = "logits", output: str = "label",
                  labels=LABELS) -> DataFrame:
    """Add the label of the greatest logit (ties to the lowest index; null for bad arrays)."""
    from ..functions.labels import decode_logits

    return df.withColumn(output, decode_logits(F.col(logits_col), labels))
