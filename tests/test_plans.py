"""Plan checks: no row-at-a-time Python, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from .jobs import job

JOBS = ["ingest_comment_feed", "stance_counts_from_feed", "stance_counts_backfill", "label_messages",
        "reply_stance_pairs", "thread_stance_summary", "attach_parent_body", "late_messages",
        "community_breakdown", "top_threads_per_hour", "approx_thread_reach", "keyword_hits",
        "classification_report", "merge_count_batches"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small, name):
    text = plan_text(job(name)(spark, small))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_topic_scan_reads_only_the_value(spark, small):
    text = plan_text(job("stance_counts_backfill")(spark, small))
    assert "ReadSchema: struct<value:string>" in text


def test_one_stemming_pass_per_feed_job(spark, small):
    text = plan_text(job("stance_counts_from_feed")(spark, small))
    assert text.count("ArrowEvalPython (") == 1


def test_monitor_scans_are_pruned(spark, small):
    text = plan_text(job("thread_comment_counts")(spark, small))
    assert "ReadSchema: struct<comment_id:string,created_utc:double,fetched_at:timestamp,author:string,ups:int,link_id:string>" in text
