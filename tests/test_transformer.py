"""Labels from a stored transformer: word pieces, truncation, and scores prompt by prompt."""

from __future__ import annotations

import numpy as np
import onnxruntime
import pandas as pd
import pytest

from stancewire.config import LABELS
from stancewire.operators.transformer import ENCODED, TransformerScorer, encode_texts, in_parts
from stancewire.plans import models, topic

PIECES = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "the", "war", "##s", "w", "##a", "##r", "a", "##t", "s", "t"]


def test_word_pieces_and_truncation(spark):
    texts = [("The wars, the WAR",), ("wat " * 10,), (None,), ("Thé",)]
    out = encode_texts(spark.createDataFrame(texts, "text string").coalesce(1), "text", PIECES, max_length=8).collect()
    ids = {piece: i for i, piece in enumerate(PIECES)}
    first = ["[CLS]", "the", "war", "##s", "[UNK]", "the", "war", "[SEP]"]
    assert out[0].input_ids == [ids[p] for p in first] and out[0].attention_mask == [1] * 8
    assert (out[0].n_tokens, out[0].truncated) == (8, False)
    assert len(out[1].input_ids) == 8 and out[1].truncated and out[1].n_tokens == 32
    assert out[2].input_ids == [ids["[CLS]"], ids["[SEP]"]]
    assert out[3].input_ids == [ids["[CLS]"], ids["the"], ids["[SEP]"]]


def test_a_large_batch_is_encoded_in_parts(spark):
    parts = list(in_parts(iter([pd.Series(range(5)), pd.Series([], dtype=int), pd.Series(range(5, 7))]), 2))
    assert [part.tolist() for part in parts] == [[0, 1], [2, 3], [4], [5, 6]]
    texts = spark.range(0, 3 * ENCODED + 1, 1, 1).selectExpr("id", "repeat('war ', cast(id % 7 as int)) as text")
    out = encode_texts(texts, "text", PIECES).collect()
    assert [(r.id, r.n_tokens) for r in out] == [(i, i % 7 + 2) for i in range(3 * ENCODED + 1)]


def test_every_message_gets_the_scores_of_its_prompt(spark, small):
    stored = models.exported_model(spark, small)
    session = onnxruntime.InferenceSession(bytes(stored.model), providers=["CPUExecutionProvider"])
    encoded = models.encode_prompts(spark, small).collect()
    scored = {(r.partition, r.offset): r for r in models.score_with_external_model(spark, small).collect()}
    assert len(scored) == len(encoded) == topic.valid_messages(spark, small).count()
    for row in encoded:
        alone = {"input_ids": np.array([row.input_ids]), "attention_mask": np.array([row.attention_mask])}
        logits = session.run(None, alone)[0][0]
        found = scored[row.partition, row.offset]
        assert found.logits == pytest.approx(logits.tolist(), abs=1e-4) and found.truncated == row.truncated
        assert found.label == LABELS[int(np.argmax(found.logits))]


def test_no_rows_give_no_scores(spark, small):
    stored = models.exported_model(spark, small)
    empty = spark.createDataFrame([], "prompt string")
    assert TransformerScorer(stored.model, stored.vocabulary).label(empty).columns == ["prompt", "truncated", "logits", "label"]
    assert TransformerScorer(stored.model, stored.vocabulary).label(empty).isEmpty()


def test_unknown_model_is_refused(spark, small):
    with pytest.raises(ValueError, match="no stored model missing"):
        models.exported_model(spark, small, "missing")


def test_truncated_prompts_tell_what_is_left_of_the_comment(spark, small):
    window = 120
    vocabulary = models.exported_model(spark, small).vocabulary
    contexts = topic.build_comment_context(spark, small).select("partition", "offset", "comment")
    alone = {(r.partition, r.offset): r.n_tokens - 2 for r in encode_texts(contexts, "comment", vocabulary).collect()}
    whole = {(r.partition, r.offset): r.n_tokens for r in models.encode_prompts(spark, small).collect()}
    cut = models.truncated_prompts(spark, small, max_length=window).collect()
    assert {(r.partition, r.offset) for r in cut} == {key for key, n in whole.items() if n > window} and cut
    for r in cut:
        key = (r.partition, r.offset)
        assert (r.prompt_tokens, r.comment_tokens) == (whole[key], alone[key])
        assert r.comment_tokens_kept == max(0, alone[key] - (whole[key] - window))
