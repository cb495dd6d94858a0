"""Feed jobs that depend on topic relevance, against a brute-force version.

Relevance is recomputed here in plain Python (tokens, stop words, stems, keyword match)
and handed to DuckDB as a table; the library's SQL statements then give the rest of each job.
"""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest
import regex
from pyspark.ml.feature import StopWordsRemover

from stancewire.config import DEFAULT_KEYWORDS, TOKEN_PATTERN
from stancewire.functions.porter import stem
from stancewire.plans import feed
from stancewire.plans.feed_sql import FEED_RESULTS_SQL, LATEST_P

from .compare import TABLES, assert_same


def brute_relevance(posts: pd.DataFrame, stem_keywords=True) -> pd.DataFrame:
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    pattern = regex.compile(TOKEN_PATTERN)
    targets = [(k, stem(k) if stem_keywords else k) for k in DEFAULT_KEYWORDS]
    rows = []
    for post_id, title, selftext in posts[["post_id", "title", "selftext"]].itertuples(index=False):
        text = (title or "") + " " + (selftext if isinstance(selftext, str) else "")
        stems = {stem(t) for t in pattern.findall(text.lower()) if t not in stops}
        matched = sorted({k for k, s in targets if s in stems})
        rows.append((post_id, bool(matched), matched))
    return pd.DataFrame(rows, columns=["post_id", "relevant", "matched"])


def connect(root: str, stem_keywords=True):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    posts = con.sql(LATEST_P).df()
    rel = brute_relevance(posts, stem_keywords)
    con.register("relevance_df", rel)
    con.sql("CREATE TABLE relevance AS SELECT * FROM relevance_df")
    return con


@pytest.mark.parametrize("name", sorted(FEED_RESULTS_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_brute_force(spark, name, scale):
    from .conftest import scale_dir

    root = scale_dir(scale)
    expected = connect(root).sql(FEED_RESULTS_SQL[name]).df()
    assert_same(getattr(feed, name)(spark, root), expected, name)


def test_unstemmed_relevance_matches_brute_force(spark, medium):
    expected = connect(medium, stem_keywords=False).sql("SELECT post_id, relevant, matched FROM relevance").df()
    assert_same(feed.relevant_posts_unstemmed(spark, medium), expected, "relevant_posts_unstemmed")


def test_stems_and_stop_words_match_brute_force(spark, medium):
    con = connect(medium)
    posts = con.sql(LATEST_P).df()
    stops = set(StopWordsRemover.loadDefaultStopWords("english"))
    pattern = regex.compile(TOKEN_PATTERN)
    kept, stems = {}, {}
    for post_id, title, selftext in posts[["post_id", "title", "selftext"]].itertuples(index=False):
        text = (title or "") + " " + (selftext if isinstance(selftext, str) else "")
        toks = [t for t in map(str.lower, pattern.findall(text)) if t not in stops]
        kept[post_id] = toks
        stems[post_id] = [stem(t) for t in toks]
    got_kept = {r.post_id: list(r.tokens) for r in feed.remove_post_stop_words(spark, medium).collect()}
    got_stems = {r.post_id: list(r.stems) for r in feed.stem_post_tokens(spark, medium).collect()}
    assert got_kept == kept
    assert got_stems == stems


def test_publish_round_trip(spark, medium):
    """Parsing a published message with the message schema gives back the ingested row."""
    from pyspark.sql import functions as F
    from stancewire.sources.schemas import COMMENT_MESSAGE

    published = feed.publish_comment_messages(spark, medium)
    parsed = published.select(F.from_json("value", COMMENT_MESSAGE).alias("m")).select("m.*")
    ingested = feed.ingest_comment_feed(spark, medium)
    assert parsed.exceptAll(ingested).count() == 0 and ingested.exceptAll(parsed).count() == 0
    keys = published.select(F.json_object_keys("value").alias("k")).first()["k"]
    assert sorted(keys) == sorted(COMMENT_MESSAGE.fieldNames())
