"""Language-model scores against a plain count of every n-gram."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from stancewire.llm import backoff
from tests.llm.rows import documents, empty


def plain_scores(texts):
    def grams(ids):
        return Counter(tuple(ids[i:i + n]) for n in (1, 2, 3) for i in range(len(ids) - n + 1))

    own = [grams(ids) for ids in texts]
    total, tokens = sum(own, Counter()), sum(map(len, texts))
    for ids, mine in zip(texts, own):
        left, score = tokens - len(ids), 0.0
        for i in range(len(ids)):
            factor = 1.0
            for n in range(min(3, i + 1), 0, -1):
                gram = tuple(ids[i - n + 1:i + 1])
                seen = total[gram] - mine[gram]
                if seen:
                    score += math.log(factor * seen / (total[gram[:-1]] - mine[gram[:-1]] if n > 1 else left))
                    break
                factor *= 0.4
            else:
                score += math.log(factor / 0.4 / max(left, 1))
        yield score


@pytest.mark.parametrize("chunk", [500, 3_000_000])
def test_scores_match_plain_counts(spark, monkeypatch, chunk):
    from tokenizers import Tokenizer

    monkeypatch.setattr(backoff, "CHUNK_TOKENS", chunk)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = documents(spark)
    rows = docs.collect()
    ids = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in rows]
    expected = sorted((r.doc_id or -1, len(x), s) for r, x, s in zip(rows, ids, plain_scores(ids)))
    found = sorted((r.doc_id or -1, r.n_tokens, r.log_score) for r in backoff.score_documents(docs, shares=5).collect())
    assert [x[:2] for x in found] == [x[:2] for x in expected]
    assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


def test_empty_table(spark):
    assert backoff.score_documents(empty(spark)).count() == 0


def test_numbering_does_not_depend_on_the_size_of_codes():
    codes, document = np.array([7, 5, 7, 7, 5, 9]), np.array([0, 0, 0, 1, 1, 1])
    for large in (0, 1 << 62):
        number, own, first, times = backoff.numbered(codes + large, document)
        assert [x.tolist() for x in (number, own, first, times)] == [[1, 0, 1, 1, 0, 2], [2, 1, 2, 1, 1, 1], [1, 0, 5], [2, 3, 1]]
