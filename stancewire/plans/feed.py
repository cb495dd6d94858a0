"""Jobs over the landed comment and post feeds: archives, thread context, topic selection,
ingestion into comment and post messages, and stance counts straight from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import DEFAULT_KEYWORDS, LABELS
from ..functions.labels import argmax_label
from ..functions.text import stem_words
from ..functions.time import day_start
from ..operators import records, relevance, threads
from ..operators.aggregate import hourly_stance_counts
from ..operators.classify import (label_comments, label_from_counts, reply_text, thread_text,
                                  with_lexicon_counts)
from ..operators.terms import marking_terms
from ..sources.tables import read_table


def comment_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comment_feed")


def post_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_feed")


def comment_archive(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Latest landing per comment id (optionally only some columns)."""
    return records.latest_landing(comment_landings(spark, root), "comment_id", columns=columns)


def post_archive(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Latest landing per post id (optionally only some columns)."""
    return records.latest_landing(post_landings(spark, root), "post_id", columns=columns)


def tracked_communities(spark: SparkSession, root: str) -> DataFrame:
    return records.tracked_names(read_table(spark, root, "communities"))


# ---- archives ---------------------------------------------------------------------------

def merge_comment_archive(spark: SparkSession, root: str) -> DataFrame:
    """The comment archive: every comment id at its newest landing, all columns."""
    return comment_archive(spark, root)


def merge_post_archive(spark: SparkSession, root: str) -> DataFrame:
    """The post archive: every post id at its newest landing, all columns."""
    return post_archive(spark, root)


# ---- filters and thread context -----------------------------------------------------------

def filter_communities(spark: SparkSession, root: str, names=None) -> DataFrame:
    """Comment landings of the listed communities (default: the tracked ones), any case."""
    names = tracked_communities(spark, root) if names is None else names
    return records.filter_communities(comment_landings(spark, root), names)


def attach_parent_body(spark: SparkSession, root: str) -> DataFrame:
    """Each comment with the body of the comment it replies to, when that one landed."""
    archive = comment_archive(spark, root, ["comment_id", "fetched_at", "parent_id", "body"])
    with_parent = threads.attach_parent(archive.select("comment_id", "parent_id"),
                                        archive.select("comment_id", "body"))
    return with_parent.select("comment_id", "parent_id", "parent_content")


def attach_submission_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each comment of a known thread with the title and text of the thread's post."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "link_id"])
    posts = post_archive(spark, root, ["post_id", "fetched_at", "title", "selftext"])
    joined = threads.attach_submission(comments, posts)
    return joined.select("comment_id", "link_id", "submission_title", "submission_text")


def missing_parent_comments(spark: SparkSession, root: str) -> DataFrame:
    """Replies whose parent comment never landed, with the reply's community."""
    archive = comment_archive(spark, root, ["comment_id", "fetched_at", "parent_id", "subreddit"])
    return threads.missing_parents(archive).select("comment_id", "missing_parent", "subreddit")


def reply_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every comment in its reply tree and the top-level comment it descends from."""
    archive = comment_archive(spark, root, ["comment_id", "fetched_at", "parent_id"])
    return threads.reply_depth(archive)


# ---- topic relevance ------------------------------------------------------------------------

def _current_posts(spark, root):
    return post_archive(spark, root, ["post_id", "fetched_at", "title", "selftext"])


def tokenize_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of every post's title and text."""
    return relevance.tokenize_posts(_current_posts(spark, root))


def remove_post_stop_words(spark: SparkSession, root: str, stop_words=None) -> DataFrame:
    """Post tokens without English stop words, order and repeats kept."""
    return relevance.remove_stop_words(relevance.tokenize_posts(_current_posts(spark, root)),
                                       stop_words=stop_words)


def stem_post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Porter stems of every post's remaining tokens."""
    return relevance.post_stems(_current_posts(spark, root))


def relevant_posts(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Whether each post is on the topic and which keywords match (both sides stemmed)."""
    return relevance.match_keywords(_current_posts(spark, root), keywords, stem_keywords=True)


def relevant_posts_unstemmed(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """The original relevance test: unstemmed keywords against stemmed post words."""
    return relevance.match_keywords(_current_posts(spark, root), keywords, stem_keywords=False)


def keyword_hits(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Posts made relevant by each keyword and their share of all posts.

    One aggregate pass counts all posts and each keyword's posts together; the single
    result row is then turned into one row per keyword.
    """
    matched = relevance.match_keywords(_current_posts(spark, root), keywords)
    words = list(dict.fromkeys(k.lower() for k in keywords))
    totals = matched.agg(F.count(F.lit(1)).alias("_all"),
                         *[F.count(F.when(F.array_contains("matched", k), 1)).alias(f"_k{i}")
                           for i, k in enumerate(words)])
    per_keyword = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"_k{i}").alias("posts"))
                            for i, k in enumerate(words)])
    rows = totals.select("_all", F.inline(per_keyword))
    return rows.select("keyword", F.col("posts").cast("bigint").alias("posts"),
                       F.try_divide(F.col("posts").cast("double"), F.col("_all").cast("double")).alias("share"))


def keyword_trend(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """New on-topic posts per UTC day and keyword."""
    posts = post_archive(spark, root, ["post_id", "fetched_at", "created_utc", "title", "selftext"])
    matched = relevance.match_keywords(posts, keywords, keys=("post_id", "created_utc"))
    exploded = matched.select(day_start(F.col("created_utc")).alias("day"), F.explode("matched").alias("keyword"))
    return exploded.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("posts"))


def suggest_keywords(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Terms that could join the keyword list: ``term, on_topic, admits, lift``.

    A term is a stem found in on-topic posts. A keyword with that stem would bring in the
    ``admits`` posts that have it and are not on the topic yet; a ``lift`` above 1 says that
    on-topic posts have it more often than all posts do.
    """
    known = F.array(*[F.lit(stem) for stem in sorted(set(stem_words(keywords)))])
    stems = relevance.post_stems(_current_posts(spark, root))
    posts = stems.select(F.when(F.arrays_overlap("stems", known), "on topic").alias("label"), F.array_except("stems", known).alias("terms"))
    found = marking_terms(posts, "terms", labels=("on topic",))
    return found.select("term", F.col("texts").alias("on_topic"), F.col("others").alias("admits"), "lift")


def missed_topic_comments(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Comments of tracked communities that name the topic in a thread whose post does not.

    Ingestion judges a thread by its post, so these are never collected. Every landing is
    reduced to its matching keywords where it lies; texts are not shuffled.
    """
    complete = (F.col("author").isNotNull() & F.col("body").isNotNull()).alias("complete")
    landings = comment_landings(spark, root).select("comment_id", "fetched_at", "subreddit", "link_id", complete, "body")
    current = records.latest_landing(relevance.match_texts(landings, "body", keywords), "comment_id")
    named = records.filter_communities(current.where(F.col("complete") & (F.size("matched") > 0)), tracked_communities(spark, root))
    off_topic = relevance.match_keywords(_current_posts(spark, root), keywords).where(~F.col("relevant")).select("post_id")
    return named.withColumn("post_id", records.thread_id(F.col("link_id"))).join(off_topic, "post_id").select(
        "comment_id", "post_id", "subreddit", "matched")


# ---- ingestion ---------------------------------------------------------------------------

def on_topic_comments(spark: SparkSession, root: str, communities=None,
                      keywords=DEFAULT_KEYWORDS, stem_keywords: bool = True,
                      thread_counts: bool = False) -> DataFrame:
    """Current comments of tracked communities, complete, in on-topic threads, with context.

    Comments are chosen by their narrow columns: community, completeness and a thread whose
    post is relevant, which is decided once per post. Their texts and those of their parents,
    looked up among all comments, are fetched last. Keeps ``comment_id, parent_id, link_id``
    for thread reports. With ``thread_counts`` each row also carries ``_thread_counts``, the
    lexicon counts of its thread's title and text, computed once per post.
    """
    landings = comment_landings(spark, root)
    complete = (F.col("author").isNotNull() & F.col("body").isNotNull()).alias("complete")
    current = records.latest_landing(
        landings.select("comment_id", "fetched_at", "subreddit", "parent_id", "link_id", complete), "comment_id")
    names = tracked_communities(spark, root) if communities is None else communities
    posts = post_archive(spark, root, ["post_id", "fetched_at", "title", "selftext"])
    relevant = relevance.relevant_post_ids(posts, keywords, stem_keywords)
    chosen = records.filter_communities(current.where("complete"), names).join(
        relevant, records.thread_id(F.col("link_id")) == F.col("post_id"), "left_semi")
    if thread_counts:
        posts = with_lexicon_counts(posts, thread_text(F.col("title"), F.col("selftext")), "_thread_counts")
    return threads.attach_submission(threads.with_texts(chosen, landings), posts)


def ingest_comment_feed(spark: SparkSession, root: str, communities=None,
                        keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Comment messages: one per on-topic comment of a tracked community, context attached."""
    return records.shape_comments(on_topic_comments(spark, root, communities, keywords))


def ingest_post_feed(spark: SparkSession, root: str, communities=None) -> DataFrame:
    """Post messages: current posts of tracked communities with an author, preview URL extracted."""
    names = tracked_communities(spark, root) if communities is None else communities
    posts = records.filter_communities(post_archive(spark, root), names)
    return records.shape_submissions(posts.where(F.col("author").isNotNull()))


def comment_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Comments ingestion skips, with the first failed check: author, body, known post."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "author", "body", "link_id"])
    post_ids = post_landings(spark, root).select(F.col("post_id").alias("_post_key")).distinct() \
        .withColumn("_known", F.lit(True))
    judged = comments.withColumn("_post_key", records.thread_id(F.col("link_id"))) \
        .join(post_ids, "_post_key", "left")
    reason = records.comment_reject_reason(F.col("author"), F.col("body"),
                                           F.coalesce(F.col("_known"), F.lit(False)))
    return judged.select("comment_id", reason.alias("reason"), "fetched_at").where(F.col("reason").isNotNull())


def message_json(messages: DataFrame) -> DataFrame:
    """``id, value``: each message as one JSON object, null fields written as JSON null."""
    fields = [F.col(c) for c in messages.columns]
    return messages.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def publish_comment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingested comment messages serialised for the comment topic."""
    return message_json(ingest_comment_feed(spark, root))


def post_message_outcomes(spark: SparkSession, root: str, communities=None) -> DataFrame:
    """What becomes of every current post of a tracked community: ``id``, ``value``, ``reason``.

    A post with an author gives a message for the post topic, as one JSON object with nulls
    kept; one without gives the reason why it is put aside.
    """
    names = tracked_communities(spark, root) if communities is None else communities
    posts = records.shape_submissions(records.filter_communities(post_archive(spark, root), names))
    message = F.to_json(F.struct(*posts.columns), {"ignoreNullFields": "false"})
    known = F.col("author").isNotNull()
    return posts.select("id", F.when(known, message).alias("value"), F.when(~known, F.lit("missing_author")).alias("reason"))


def publish_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Current posts of tracked communities serialised for the post topic."""
    return post_message_outcomes(spark, root).where("reason is null").select("id", "value")


def erase_deleted_comments(spark: SparkSession, root: str) -> DataFrame:
    """All comment landings, without texts and author names that were deleted at the source since."""
    return records.erase_deleted(comment_landings(spark, root))


# ---- stance from the feeds -------------------------------------------------------------------

def labelled_feed_comments(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """On-topic comments with their stance label (lexicon by default).

    The lexicon label is computed from part counts: the thread's title and text are counted
    once per post, the parent and body once per comment.
    """
    cols = ["comment_id", "parent_id", "link_id", "created_utc", "body", "subreddit", "ups",
            "parent_content", "submission_title", "submission_text"]
    if scorer is not None:
        return label_comments(on_topic_comments(spark, root).select(*cols), scorer)
    rows = on_topic_comments(spark, root, thread_counts=True).select(*cols, "_thread_counts")
    counted = with_lexicon_counts(rows, reply_text(F.col("parent_content"), F.col("body")), "_reply_counts")
    return label_from_counts(counted, ["_thread_counts", "_reply_counts"]).drop("_thread_counts", "_reply_counts")


def stance_counts_from_feed(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Hourly comments and votes per community and stance, from the raw feeds in batch."""
    labelled = labelled_feed_comments(spark, root, scorer)
    return hourly_stance_counts(labelled, time_col="created_utc", id_col="comment_id")


def thread_stance_summary(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Per on-topic thread, comments of each stance and the leading stance."""
    labelled = labelled_feed_comments(spark, root, scorer)
    per_post = labelled.groupBy(records.thread_id(F.col("link_id")).alias("post_id")).agg(
        *[F.count(F.when(F.col("label") == lab, 1)).alias(lab.replace(" ", "_")) for lab in LABELS])
    cols = [F.col(lab.replace(" ", "_")) for lab in LABELS]
    return per_post.withColumn("leaning", argmax_label(cols))


def reply_stance_pairs(spark: SparkSession, root: str, scorer=None) -> DataFrame:
    """Stance of replies against the stance of the comments they answer (all nine pairs).

    Each labelled comment is emitted twice, keyed by its own id (as a possible parent) and
    by its parent's id (as a reply), and one grouped pass per key pairs a parent's label
    with the label counts of its replies. Counts are combined before the shuffle, so a
    comment with very many replies costs no more than its share of input splits.
    """
    labelled = labelled_feed_comments(spark, root, scorer)
    # Labels travel as their index, so every aggregate buffer is fixed-width (hash aggregation).
    index = F.array_position(F.array(*[F.lit(lab) for lab in LABELS]), F.col("label")).cast("int")
    roles = F.array(
        F.struct(F.col("comment_id").alias("_key"), F.lit(True).alias("_parent"), index.alias("_label")),
        F.struct(records.parent_comment_id(F.col("parent_id")).alias("_key"), F.lit(False).alias("_parent"),
                 index.alias("_label")))
    keyed = labelled.select(F.inline(roles)).where(F.col("_key").isNotNull())
    per_key = keyed.groupBy("_key").agg(
        F.max(F.when(F.col("_parent"), F.col("_label"))).alias("_parent_index"),
        *[F.count(F.when(~F.col("_parent") & (F.col("_label") == i + 1), 1)).alias(f"_r{i}")
          for i in range(len(LABELS))])
    sums = per_key.where(F.col("_parent_index").isNotNull()).groupBy(
        F.element_at(F.array(*[F.lit(lab) for lab in LABELS]), F.col("_parent_index")).alias("parent_label")).agg(
        *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(LABELS))])
    cells = sums.select("parent_label", F.inline(F.array(*[
        F.struct(F.lit(lab).alias("reply_label"), F.col(f"_r{i}").alias("pairs")) for i, lab in enumerate(LABELS)])))
    grid = spark.createDataFrame([(p, r) for p in LABELS for r in LABELS], "parent_label string, reply_label string")
    return grid.join(cells, ["parent_label", "reply_label"], "left").select(
        "parent_label", "reply_label", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def community_relevance_rate(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per tracked community, comments, those in on-topic threads, and their share."""
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "link_id"])
    posts = _current_posts(spark, root)
    flags = relevance.match_keywords(posts, keywords).select(
        F.col("post_id").alias("_post_key"), F.col("relevant").alias("_relevant"))
    judged = comments.withColumn("_post_key", records.thread_id(F.col("link_id"))) \
        .join(flags, "_post_key", "left")
    per_name = judged.groupBy(F.lower("subreddit").alias("_lname")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("_relevant"), 1)).alias("relevant"))
    names = tracked_communities(spark, root).select(F.col("name").alias("subreddit"),
                                                    F.lower("name").alias("_lname"))
    out = names.join(per_name, "_lname", "left")
    comments_col = F.coalesce("comments", F.lit(0)).cast("bigint")
    return out.select("subreddit", comments_col.alias("comments"),
                      F.coalesce("relevant", F.lit(0)).cast("bigint").alias("relevant"),
                      F.try_divide(F.col("relevant").cast("double"), F.col("comments").cast("double")).alias("share"))


def daily_topic_intensity(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per UTC day and tracked community: comments, those in on-topic threads, and their share.

    The daily view of how much of each community's discussion the topic takes; days with no
    comment in a community are absent. Comments of unknown posts count as not on the topic.
    """
    comments = comment_archive(spark, root, ["comment_id", "fetched_at", "subreddit", "link_id", "created_utc"])
    flags = relevance.match_keywords(_current_posts(spark, root), keywords).select(
        F.col("post_id").alias("_post_key"), F.col("relevant").alias("_relevant"))
    tracked = records.filter_communities(comments, tracked_communities(spark, root))
    judged = tracked.withColumn("_post_key", records.thread_id(F.col("link_id"))).join(flags, "_post_key", "left")
    names = tracked_communities(spark, root).select(F.col("name").alias("subreddit"), F.lower("name").alias("_lname"))
    per_day = judged.groupBy(day_start(F.col("created_utc")).alias("day"), F.lower("subreddit").alias("_lname")).agg(
        F.count(F.lit(1)).alias("comments"), F.count(F.when(F.col("_relevant"), 1)).alias("on_topic"))
    out = per_day.join(names, "_lname")
    return out.select("day", "subreddit", "comments", "on_topic",
                      F.try_divide(F.col("on_topic").cast("double"), F.col("comments").cast("double")).alias("share"))
