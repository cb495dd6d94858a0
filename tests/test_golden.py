"""Golden cases: stems, relevance, prompts, labels, decoding, event time and evaluation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stancewire.config import LABELS
from stancewire.functions import porter
from stancewire.functions.labels import decode_logits
from stancewire.functions.time import event_time, hour_start, single_precision
from stancewire.operators import evaluate, records, relevance
from stancewire.operators.classify import build_context, build_prompt, label_comments

# Examples from Porter's paper and the topic keywords.
STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "digitizer": "digit", "vietnamization": "vietnam",
    "generalizations": "gener", "oscillators": "oscil", "triplicate": "triplic", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow", "airliner": "airlin",
    "adjustment": "adjust", "adoption": "adopt", "communism": "commun", "effective": "effect",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "palestinians": "palestinian", "palestine": "palestin", "hamas": "hama", "israeli": "isra",
    "israel": "israel", "israel-hamas": "israel-hama", "al-aqsa": "al-aqsa", "gaza": "gaza",
    "zionism": "zionism", "zionist": "zionist", "jerusalem": "jerusalem",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_porter_stem(word, expected):
    assert porter.stem(word) == expected


def test_stems_on_executors_match_driver(spark):
    df = spark.createDataFrame([(list(STEMS),)], "tokens array<string>")
    got = relevance.stem_corpus(df).first()["stems"]
    assert got == [STEMS[w] for w in STEMS]


# Post texts made up for the test, and whether they are on the topic:
# (text, original test, stemmed keywords).
RELEVANCE = [
    ("Israel's reply", True, True),
    ("Palestinians vote", True, True),
    ("Al-Aqsa, today.", True, True),
    ("Palestine update", False, True),
    ("Hamas statement", False, True),
    ("Israeli cabinet", False, True),
    ("Gaza update", False, False),
    ("Israel-Hamas talks", False, False),
    ("Weather report", False, False),
    ("ISRAEL in capitals", True, True),
]


def test_relevance_golden(spark):
    posts = spark.createDataFrame([(str(i), t, None) for i, (t, _, _) in enumerate(RELEVANCE)],
                                  "post_id string, title string, selftext string")
    stemmed = {r.post_id: r.relevant for r in relevance.match_keywords(posts).collect()}
    original = {r.post_id: r.relevant for r in relevance.match_keywords(posts, stem_keywords=False).collect()}
    for i, (_, orig, fixed) in enumerate(RELEVANCE):
        assert original[str(i)] is orig, RELEVANCE[i]
        assert stemmed[str(i)] is fixed, RELEVANCE[i]


def test_matched_keywords_sorted_and_distinct(spark):
    # A made-up post.
    posts = spark.createDataFrame([("p", "Hamas and Israel, israel again", "jerusalem")],
                                  "post_id string, title string, selftext string")
    assert relevance.match_keywords(posts).first()["matched"] == ["hamas", "israel", "jerusalem"]


def test_tokens_keep_compounds_and_drop_punctuation(spark):
    # A made-up post.
    posts = spark.createDataFrame([("p", "Israel-Hamas talks, x/y: ＧＡＺＡ café!", None)],
                                  "post_id string, title string, selftext string")
    toks = relevance.tokenize_posts(posts).first()["tokens"]
    assert toks == ["israel-hamas", "talks", "x/y", "ｇａｚａ", "café"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "war", "is", "war", "and", "the", "peace"],)], "tokens array<string>")
    assert relevance.remove_stop_words(df).first()["tokens"] == ["war", "war", "peace"]


PROMPTS = [
    ("T", "S", "P", "B", "title of the post: T\npost: S. P\ncomment: B"),
    ("T", "S", None, "B", "title of the post: T\npost: S. \ncomment: B"),
    (None, None, None, "B", "title of the post: \npost: . \ncomment: B"),
]


def test_prompts(spark):
    df = spark.createDataFrame([(t, s, p, b) for t, s, p, b, _ in PROMPTS],
                               "submission_title string, submission_text string, parent_content string, body string")
    got = [r.prompt for r in build_prompt(build_context(df)).collect()]
    assert got == [x[-1] for x in PROMPTS]


def test_lexicon_labels_and_ties(spark):
    # Comment bodies made up for the test.
    rows = [
        ("a ceasefire and siege", "with palestine"),
        ("hostages, security; report", "with israel"),
        ("report ceasefire hostages", "neutral"),  # three-way tie goes to the first label
        ("nothing here", "neutral"),
        ("siege terror", "with palestine"),  # tie between the last two goes to the earlier one
        ("reports of ceasefire-talks", "neutral"),  # whole tokens only
    ]
    df = spark.createDataFrame([(None, None, None, b) for b, _ in rows],
                               "submission_title string, submission_text string, parent_content string, body string")
    got = [r.label for r in label_comments(df).collect()]
    assert got == [x for _, x in rows]


def test_decode_logits(spark):
    rows = [([1.0, 3.0, 3.0], "with palestine"), ([0.0, 0.0, 0.0], "neutral"), ([0.1, 0.2, 0.3], "with israel"),
            (None, None), ([1.0, None, 0.0], None), ([1.0, 2.0], None), ([1.0, 2.0, 3.0, 4.0], None)]
    df = spark.createDataFrame([(r,) for r, _ in rows], "logits array<double>")
    got = [r.p for r in df.select(decode_logits(F.col("logits")).alias("p")).collect()]
    assert got == [x for _, x in rows]


def test_decode_messages_permissive(spark):
    # Made-up topic records, one per malformation.
    values = [
        '{"timestamp": 1704103500.0, "id": "c1", "body": "I agree.", "author": "u1", "subreddit_id": "t5_a", '
        '"subreddit": "news", "ups": 3, "parent_content": null, "submission_title": "Talks", "submission_text": ""}',
        '{"timestamp": 1704103500, "id": "c2", "body": "b", "subreddit": "news", "extra": [1, 2]}',
        '{"timestamp": 1704103500.5, "id": "c3", "body": "b", "subreddit": "news", "ups": "x"}',
        '{"timestamp": 1704103500.5, "body": "b", "subreddit": "news"}',
        '{"timestamp": 1704103500.5, "id": "c5", "bo',
        "",
        None,
        "[1, 2]",
        "{}",
    ]
    logged = dt.datetime(2024, 1, 1, 10)
    recs = spark.createDataFrame([(0, i, logged, v) for i, v in enumerate(values)],
                                 "partition int, offset bigint, log_time timestamp, value string")
    valid, rejects = records.split_message_rejects(recs)
    got_valid = {r.offset: r for r in valid.collect()}
    got_rejects = {r.offset: r.reason for r in rejects.collect()}
    assert sorted(got_valid) == [0, 1, 2]
    assert got_valid[1].timestamp == 1704103500.0 and got_valid[2].ups is None and got_valid[0].ups == 3
    assert got_rejects == {3: "missing_id", 4: "unparseable", 5: "unparseable", 6: "unparseable",
                           7: "unparseable", 8: "missing_id"}
    assert len(got_valid) + len(got_rejects) == len(values)


def test_event_time_and_float_rounding(spark):
    df = spark.createDataFrame([(1704067200.0,), (1704067199.0,), (1704074405.0,), (1709896702.6179864,)], "ts double")
    rows = df.select(hour_start(F.col("ts")).alias("h"),
                     hour_start(single_precision(F.col("ts"))).alias("fh"),
                     event_time(F.col("ts")).alias("t")).collect()
    hours = [r.h.replace(tzinfo=None) for r in rows]
    assert hours[:3] == [dt.datetime(2024, 1, 1, 0), dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1, 2)]
    fhours = [r.fh.replace(tzinfo=None) for r in rows]
    assert fhours[:3] == [dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 1)]
    assert rows[3].t.microsecond == 617986


def _expanded_published_matrix(spark):
    cells = [[622, 90, 139], [76, 622, 182], [87, 140, 674]]
    rows = []
    for i, t in enumerate(LABELS):
        for j, p in enumerate(LABELS):
            rows.append(("published", t, p, cells[i][j]))
    df = spark.createDataFrame(rows, "model_name string, truth string, predicted string, n int")
    return df.select("model_name", "truth", "predicted", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("one"))


def test_published_matrix_report(spark):
    df = _expanded_published_matrix(spark)
    report = {r.row: r for r in evaluate.classification_report(df).collect()}
    assert report["accuracy"].support == 2632
    assert round(report["accuracy"].f1, 4) == 0.7287
    assert round(report["macro avg"].f1, 4) == 0.7299
    assert round(report["weighted avg"].precision, 4) == 0.7322
    assert round(report["neutral"].precision, 4) == 0.7924 and report["neutral"].support == 851
    assert round(report["with israel"].recall, 4) == 0.7481
    matrix = {(r.truth, r.predicted): r.n for r in evaluate.confusion_matrix(df).collect()}
    assert matrix[("neutral", "with israel")] == 139 and len(matrix) == 9


def test_tokens_of_posts_are_found_in_the_text_as_written(spark):
    from stancewire.operators.relevance import match_keywords, tokenize_posts

    posts = spark.createDataFrame([("a", "İstanbul, Israel-Hamas", "Al-Aqsa's İİ ＡＢ"), ("b", "ISRAELİ", None)],
                                  "post_id string, title string, selftext string")
    found = {r.post_id: r.tokens for r in tokenize_posts(posts).collect()}
    assert found == {"a": ["i\u0307stanbul", "israel-hamas", "al-aqsa", "s", "i\u0307i\u0307", "ａｂ"], "b": ["israeli\u0307"]}
    assert {r.post_id: r.matched for r in match_keywords(posts).collect()} == {"a": ["al-aqsa"], "b": []}
