"""Language identification: brute-force distances, odd texts and held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from stancewire.llm import language
from stancewire.llm.storage import read_table
from tests.llm.rows import documents, empty


def plain_grams(text):
    padded = " " + "".join(c if c.isalpha() else " " for c in (text or "").lower()) + " "
    while "  " in padded:
        padded = padded.replace("  ", " ")
    grams = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    grams.pop(" ")
    return grams


def code(gram):
    value = 0
    for c in gram:
        value = value << 21 | ord(c)
    return value


def test_grams_match_a_plain_count(spark):
    for row in documents(spark).collect():
        grams, counts = language.gram_counts(row.text)
        assert dict(zip(grams.tolist(), counts.tolist())) == {code(g): n for g, n in plain_grams(row.text).items()}


def test_predictions_match_plain_distances(spark):
    docs = documents(spark)
    totals = {}
    for row in docs.where("lang is not null and text is not null").collect():
        totals.setdefault(row.lang, Counter()).update(plain_grams(row.text))

    def ranked(grams, size=50):
        return [g for g, _ in sorted(grams.items(), key=lambda x: (-x[1], code(x[0])))[:size]]

    profiles = {lang: {g: i for i, g in enumerate(ranked(grams))} for lang, grams in totals.items()}
    found = language.identify_languages(docs, language.learn_profiles(docs, 50), 50).collect()
    for row in found:
        own = ranked(plain_grams(row.text))
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.lang_score) == ("und", 0.0)
            continue
        cost = {lang: sum(abs(p[g] - i) if g in p else 50 for i, g in enumerate(own)) for lang, p in profiles.items()}
        assert row.lang_pred == min(cost, key=lambda x: (cost[x], x))
        assert row.lang_score == pytest.approx(1 - min(cost.values()) / (50 * len(own)))


def test_held_out_accuracy(spark, medium):
    docs = read_table(spark, medium, "documents")
    profiles = language.learn_profiles(docs.where(~language.is_held_out()))
    rows = language.identify_languages(docs.where(language.is_held_out()), profiles).collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_empty_tables_and_clashing_columns(spark):
    docs = empty(spark)
    assert language.identify_languages(docs, language.learn_profiles(docs)).count() == 0
    named = documents(spark).withColumnRenamed("source", "lang_pred")
    found = language.identify_languages(named, language.learn_profiles(docs))
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "lang_pred", "lang_score"]
    assert {r.lang_pred for r in found.collect()} == {"und"}


def test_unlabelled_corpus_is_kept(spark):
    docs = spark.createDataFrame([(1, "one text", None, None, 8), (2, "ένα", None, None, 3), (3, "12 !", None, None, 4), (4, None, None, None, 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]
