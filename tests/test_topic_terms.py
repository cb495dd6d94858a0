"""Which terms and comments the topic's keywords miss, against brute force."""

from __future__ import annotations

from collections import Counter

import pytest
import regex
from pyspark.ml.feature import StopWordsRemover

from stancewire.config import DEFAULT_KEYWORDS, TOKEN_PATTERN
from stancewire.functions.porter import stem
from stancewire.operators.relevance import match_texts
from stancewire.plans import feed
from stancewire.sources.tables import read_table

from .conftest import scale_dir


def brute_stems(text: str) -> set[str]:
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    return {stem(word) for word in map(str.lower, regex.findall(TOKEN_PATTERN, text)) if word not in stops}


def brute_matches(text: str, keywords=DEFAULT_KEYWORDS) -> list[str]:
    stems = brute_stems(text)
    return sorted(k for k in keywords if stem(k) in stems)


def latest(rows, key: str) -> dict:
    return {r[key]: r for r in sorted(rows, key=lambda r: r.fetched_at)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_topic_comments(spark, scale):
    root = scale_dir(scale)
    tracked = {r.display_name.lower() for r in read_table(spark, root, "communities").collect() if r.tracked}
    posts = latest(read_table(spark, root, "post_feed").collect(), "post_id")
    off_topic = {key for key, p in posts.items() if not brute_matches(f"{p.title} {p.selftext or ''}")}
    expected = {}
    for key, c in latest(read_table(spark, root, "comment_feed").collect(), "comment_id").items():
        thread = c.link_id.removeprefix("t3_")
        found = brute_matches(c.body or "")
        if found and c.author is not None and c.subreddit.lower() in tracked and thread in off_topic:
            expected[key] = (thread, c.subreddit, found)
    rows = feed.missed_topic_comments(spark, root).collect()
    assert {r.comment_id: (r.post_id, r.subreddit, r.matched) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_words_that_only_end_differently_match(spark):
    keywords = ("hope", "nationalize", "sensibility", "pony", "relational", "agreed", "war")
    words = ["hoping", "hopeful", "nationalization", "sensible", "ponies", "relate", "agree", "WARS", "warfare", "İstanbul", "the", ""]
    texts = spark.createDataFrame([(w,) for w in words] + [(" ".join(words),), (None,)], "text string")
    found = match_texts(texts.selectExpr("text", "text AS kept"), "text", keywords).collect()
    assert {r.kept: r.matched for r in found} == {w: brute_matches(w or "", keywords) for w in [*words, " ".join(words), None]}
    assert sum(bool(r.matched) for r in found) > 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggested_keywords(spark, scale):
    root = scale_dir(scale)
    posts = [brute_stems(f"{p.title} {p.selftext or ''}") for p in latest(read_table(spark, root, "post_feed").collect(), "post_id").values()]
    known = {stem(k) for k in DEFAULT_KEYWORDS}
    on_topic = [stems for stems in posts if stems & known]
    inside, everywhere = Counter(t for stems in on_topic for t in stems), Counter(t for stems in posts for t in stems)
    expected = {t: (n, everywhere[t] - n, pytest.approx(n / len(on_topic) / (everywhere[t] / len(posts))))
                for t, n in inside.items() if t not in known}
    rows = feed.suggest_keywords(spark, root).collect()
    assert {r.term: (r.on_topic, r.admits, r.lift) for r in rows} == expected and len(rows) == len(expected)


def test_no_keyword_is_suggested_without_posts_on_the_topic(spark, small):
    assert feed.suggest_keywords(spark, small, keywords=("zyzzyva",)).isEmpty()
