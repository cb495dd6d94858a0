"""Thread context: parent replies, thread starters and the shape of reply trees.

Lookups are equi-joins against the unfiltered archives (latest landing per id), so a
parent or post need not pass any filter itself. Both archives are unique by id, so no join
multiplies rows. Join strategies are left to the planner: adaptive execution switches to a
broadcast only after measuring a side, and splits skewed keys such as a megathread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .records import parent_comment_id, thread_id


def attach_parent(comments: DataFrame, archive: DataFrame, on_missing: str = "null") -> DataFrame:
    """Add ``parent_content``: the body of the parent comment when it is a landed comment.

    ``archive`` holds ``comment_id, body`` unique by id. Top-level comments and parents
    that never landed get null; ``on_missing="drop"`` drops replies whose parent is absent.
    """
    parents = archive.select(F.col("comment_id").alias("_parent_key"),
                             F.col("body").alias("parent_content"))
    # Comments without a parent get keys of their own, which match nothing but spread over the tasks.
    own = F.concat(F.lit("top:"), F.col("comment_id"))
    keyed = comments.withColumn("_parent_key", F.coalesce(parent_comment_id(F.col("parent_id")), own))
    out = keyed.join(parents, "_parent_key", "left")
    if on_missing == "drop":
        out = out.where(parent_comment_id(F.col("parent_id")).isNull() | F.col("parent_content").isNotNull())
    return out.drop("_parent_key")


def with_texts(chosen: DataFrame, landings: DataFrame) -> DataFrame:
    """The current landings of the ``chosen`` comments, with ``parent_content``.

    ``chosen`` holds ``comment_id, parent_id``. Each comment asks for its own landings and
    its parent's, so of all texts only those are sent on, once, to where the comment is put
    together.
    """
    def request(text: Column, own: bool) -> Column:
        return F.struct(text.alias("_text"), F.col("comment_id").alias("_for"), F.lit(own).alias("_own"))

    asked = chosen.select(F.inline(F.array(request(F.col("comment_id"), True),
                                           request(parent_comment_id(F.col("parent_id")), False)))).where("_text is not null")
    found = landings.join(asked, F.col("comment_id") == F.col("_text"))
    fetched = F.col("fetched_at")
    return found.groupBy("_for").agg(
        F.max_by(F.struct(*landings.columns), F.when(F.col("_own"), fetched)).alias("_row"),
        F.max_by("body", F.when(~F.col("_own"), fetched)).alias("parent_content")).select("_row.*", "parent_content")


def attach_submission(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the thread's ``submission_title`` and ``submission_text``; unknown threads drop.

    ``posts`` holds ``post_id, title, selftext`` unique by post id; any further post columns
    (other than ``fetched_at``) are carried along.
    """
    extra = [c for c in posts.columns if c not in ("post_id", "title", "selftext", "fetched_at")]
    starters = posts.select(F.col("post_id").alias("_post_key"),
                            F.col("title").alias("submission_title"),
                            F.col("selftext").alias("submission_text"), *extra)
    keyed = comments.withColumn("_post_key", thread_id(F.col("link_id")))
    return keyed.join(starters, "_post_key", "inner").drop("_post_key")


def missing_parents(comments: DataFrame) -> DataFrame:
    """Replies whose parent comment id names no comment of ``comments``.

    ``comments`` is unique by ``comment_id``; the result keeps its columns plus
    ``missing_parent``.
    """
    replies = comments.withColumn("missing_parent", parent_comment_id(F.col("parent_id"))) \
        .where(F.col("missing_parent").isNotNull())
    known = comments.select(F.col("comment_id").alias("missing_parent"))
    return replies.join(known, "missing_parent", "left_anti")


def _checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def reply_depth(comments: DataFrame) -> DataFrame:
    """``comment_id, depth, root_id`` by pointer jumping over parent links.

    Each round joins every unresolved comment to the current state of its farthest known
    ancestor, doubling the distance covered, so a tree of depth d needs about log2(d)
    rounds; each round is one shuffle join and its result is checkpointed to cut lineage.
    A path that reaches a comment that never landed is broken (nulls). When a round
    resolves nothing, every remaining comment sits on or below a cycle and is null as well.
    ``comments`` is unique by ``comment_id``.
    """
    nodes = comments.select(
        "comment_id", parent_comment_id(F.col("parent_id")).alias("parent"))
    known = nodes.select(F.col("comment_id").alias("parent"), F.lit(True).alias("_landed"))
    state = nodes.join(known, "parent", "left").select(
        "comment_id",
        F.when(F.col("parent").isNull(), F.lit("done"))
         .when(F.col("_landed").isNull(), F.lit("broken"))
         .otherwise(F.lit("open")).alias("status"),
        F.col("parent").alias("anc"),
        F.lit(1).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("comment_id")).alias("root_id"),
    )
    # For "done" rows dist is the full depth; for "open" rows it counts the edges jumped so far.
    state = _checkpointed(state)
    open_count = state.where(F.col("status") == "open").count()
    while open_count:
        target = state.select(F.col("comment_id").alias("anc"), F.col("status").alias("t_status"),
                              F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"),
                              F.col("root_id").alias("t_root"))
        open_rows = state.where(F.col("status") == "open").join(target, "anc", "left")
        stepped = open_rows.select(
            "comment_id",
            F.when(F.col("t_status") == "done", F.lit("done"))
             .when(F.col("t_status") == "broken", F.lit("broken"))
             .when(F.col("t_status").isNull(), F.lit("broken"))
             .otherwise(F.lit("open")).alias("status"),
            F.when(F.col("t_status") == "open", F.col("t_anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("t_status") == "done", F.col("t_root")).alias("root_id"),
        )
        settled = state.where(F.col("status") != "open")
        new_state = _checkpointed(settled.unionByName(stepped))
        still_open = new_state.where(F.col("status") == "open").count()
        state = new_state
        if still_open == open_count:
            break
        open_count = still_open
    return state.select(
        "comment_id",
        F.when(F.col("status") == "done", F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("status") == "done", F.col("root_id")).alias("root_id"),
    )
