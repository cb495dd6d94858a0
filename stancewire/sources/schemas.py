"""Declared schemas of every input and message; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

COMMENT_FEED = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
])

POST_FEED = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("preview", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

COMMUNITIES = T.StructType([
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
])

STANCE_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("post", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("stance", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
])

SCORED_COMMENTS = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("truth", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

STANCE_MODELS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model", T.BinaryType()),
    T.StructField("vocabulary", T.ArrayType(T.StringType())),
])

COUNT_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("comments_count", T.LongType()),
    T.StructField("total_ups", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

# A comment message as published on the comment topic. The event time is kept in full
# double precision; FLOAT_TIME_MESSAGE reproduces the single-precision original.
COMMENT_MESSAGE = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("parent_content", T.StringType()),
    T.StructField("submission_title", T.StringType()),
    T.StructField("submission_text", T.StringType()),
])

FLOAT_TIME_MESSAGE = T.StructType(
    [T.StructField("timestamp", T.FloatType())] + COMMENT_MESSAGE.fields[1:]
)

POST_MESSAGE = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("preview", T.StringType()),
])

HOURLY_COUNTS = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("comments_count", T.LongType()),
    T.StructField("total_ups", T.LongType()),
])

TABLES = {
    "comment_feed": COMMENT_FEED,
    "post_feed": POST_FEED,
    "comment_messages": TOPIC_RECORDS,
    "communities": COMMUNITIES,
    "stance_examples": STANCE_EXAMPLES,
    "scored_comments": SCORED_COMMENTS,
    "count_batches": COUNT_BATCHES,
    "stance_models": STANCE_MODELS,
}
