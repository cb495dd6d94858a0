"""Approximate monitors within their error bounds; reply trees with gaps and loops."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stancewire.functions.time import DAY, floor_seconds, hour_start
from stancewire.operators import threads
from stancewire.plans import feed, monitoring, topic


def _within(est: dict, exact: dict):
    assert est.keys() == exact.keys()
    errs = []
    for k, true in exact.items():
        if true < 10:
            assert est[k] == true, (k, est[k], true)
        err = abs(est[k] - true) / true if true else 0.0
        assert err <= 0.15, (k, est[k], true)
        errs.append(err <= 0.05)
    assert sum(errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_authors(spark, scale):
    from .conftest import scale_dir

    root = scale_dir(scale)
    arch = feed.comment_archive(spark, root)
    exact = {(r.day, r.subreddit): r.n for r in arch.groupBy(
        floor_seconds(F.col("created_utc"), DAY).alias("day"), "subreddit").agg(
        F.count_distinct("author").alias("n")).collect()}
    est = {(r.day, r.subreddit): r.authors for r in monitoring.approx_active_authors(spark, root).collect()}
    _within(est, exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_thread_reach(spark, scale):
    from .conftest import scale_dir

    root = scale_dir(scale)
    exact = {r.link_id: r.n for r in feed.comment_archive(spark, root).groupBy("link_id").agg(
        F.count_distinct("author").alias("n")).collect()}
    est = {r.link_id: r.authors for r in monitoring.approx_thread_reach(spark, root).collect()}
    _within(est, exact)


def test_approx_hourly_messages(spark, medium):
    valid = topic.valid_messages(spark, medium)
    exact = {(r.date, r.subreddit): r.n for r in valid.groupBy(
        hour_start(F.col("timestamp")).alias("date"), "subreddit").agg(F.count_distinct("id").alias("n")).collect()}
    est = {(r.date, r.subreddit): r.comments for r in topic.approx_hourly_messages(spark, medium).collect()}
    _within(est, exact)


def test_approx_ups_quantiles(spark, medium):
    arch = feed.comment_archive(spark, medium).toPandas()
    got = {r.subreddit: r for r in monitoring.approx_ups_quantiles(spark, medium).collect()}
    assert set(got) == set(arch["subreddit"])
    for sub, group in arch.groupby("subreddit"):
        values = sorted(int(v) for v in group["ups"].dropna())
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[sub], name)
            if n == 0:
                assert value is None
                continue
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (sub, name, value)


def test_reply_depth_with_gaps_and_loops(spark):
    # Made-up reply links: a chain, a reply to a missing comment, and a two-comment loop.
    rows = [
        ("a", "t3_p"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_c"), ("e", "t1_d"),
        ("x", "t1_gone"), ("y", "t1_x"),
        ("l1", "t1_l2"), ("l2", "t1_l1"), ("l3", "t1_l1"),
        ("top", "t3_q"),
    ]
    df = spark.createDataFrame(rows, "comment_id string, parent_id string")
    got = {r.comment_id: (r.depth, r.root_id) for r in threads.reply_depth(df).collect()}
    assert got == {
        "a": (1, "a"), "b": (2, "a"), "c": (3, "a"), "d": (4, "a"), "e": (5, "a"),
        "x": (None, None), "y": (None, None),
        "l1": (None, None), "l2": (None, None), "l3": (None, None),
        "top": (1, "top"),
    }


def test_reply_depth_long_chain(spark):
    n = 300
    rows = [("c0", "t3_p")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, n)]
    df = spark.createDataFrame(rows, "comment_id string, parent_id string")
    got = {r.comment_id: (r.depth, r.root_id) for r in threads.reply_depth(df).collect()}
    assert all(got[f"c{i}"] == (i + 1, "c0") for i in range(n))


@pytest.mark.parametrize("seconds", [[0, 1, 1, 59, 60, 61, 3600, 3601], [0]])
def test_late_rows_against_brute_force(spark, monkeypatch, seconds):
    import datetime as dt
    import random

    from stancewire.operators import lateness

    stored, sizes = lateness.stored, []

    def watched(df, purpose):
        found = stored(df, purpose)
        if "_range" in found.columns:
            sizes.extend(r["count"] for r in found.groupBy("_range").count().collect())
        return found

    monkeypatch.setattr(lateness, "stored", watched)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, 10)
    # Log times cluster in a few seconds or in one moment; event times wander.
    rows = [(i, base + dt.timedelta(seconds=rng.choice(seconds), microseconds=rng.choice([0, 0, 5, 999999]) if len(seconds) > 1 else 0),
             1_704_103_200.0 + rng.randint(-7200, 7200)) for i in range(400)]
    df = spark.createDataFrame(rows, "n int, log_time timestamp, ts double")
    got = {r.n: r.watermark for r in lateness.mark_late(df, "log_time", "ts", 900.0).where("late").collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for n, logged, ts in rows:
        seen = max((t for m, at, t in rows if m != n and at <= logged), default=ts) - 900.0
        if (ts // 3600 + 1) * 3600 <= seen:
            expected[n] = seen
    assert got == expected and got
    assert max(sizes) < 200  # one log time is spread over tasks too
