"""Prompt assembly and arg-max decoding as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..config import LABELS, POST_PARENT_SEPARATOR, PROMPT_COMMENT, PROMPT_POST, PROMPT_TITLE


def context_title(title: Column) -> Column:
    return F.coalesce(title, F.lit(""))


def context_post(submission_text: Column, parent_content: Column) -> Column:
    """Thread text, separator and parent reply; the separator is always present."""
    return F.concat(F.coalesce(submission_text, F.lit("")), F.lit(POST_PARENT_SEPARATOR),
                    F.coalesce(parent_content, F.lit("")))


def prompt(title: Column, post: Column, comment: Column) -> Column:
    """The single string the classifier reads: title, post and comment on three lines."""
    return F.concat(F.lit(PROMPT_TITLE), title, F.lit(PROMPT_POST), post,
                    F.lit(PROMPT_COMMENT), comment)


def argmax_label(scores: list[Column], labels=LABELS) -> Column:
    """Label of the greatest score; ties go to the earliest label."""
    expr = None
    n = len(scores)
    for i in range(n - 1, -1, -1):
        wins = F.lit(True)
        for j in range(n):
            if j < i:
                wins = wins & (scores[i] > scores[j])
            elif j > i:
                wins = wins & (scores[i] >= scores[j])
        expr = F.when(wins, F.lit(labels[i])) if expr is None else F.when(wins, F.lit(labels[i])).otherwise(expr)
    return expr


def decode_logits(logits: Column, labels=LABELS) -> Column:
    """Label at the index of the greatest logit, ties to the lowest index.

    Null when the array is null, holds a null or does not have one value per label.
    """
    n = len(labels)
    valid = logits.isNotNull() & (F.size(logits) == n) & F.forall(logits, lambda x: x.isNotNull())
    return F.when(valid, argmax_label([F.get(logits, i) for i in range(n)], labels))


def margin(logits: Column, labels=LABELS) -> Column:
    """How far the greatest logit is ahead of the second, 0 when two share the top.

    Null when the array is null, does not have one value per label or holds a null or NaN.
    """
    valid = (F.size(logits) == len(labels)) & F.forall(logits, lambda x: x.isNotNull() & ~F.isnan(x))
    ordered = F.sort_array(logits, asc=False)
    first, second = F.get(ordered, 0), F.get(ordered, 1)
    return F.when(valid, F.when(first == second, 0.0).otherwise(first - second))
