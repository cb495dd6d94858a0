"""Record-level operators: current state of refetched rows, community filter, quarantine,
topic decoding and message shaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..sources.schemas import COMMENT_MESSAGE
from ..functions.json import is_json_object, preview_url, text_at
from ..functions.time import event_time, usable_seconds

# Names of the community table that make "all communities" mean no filter at all.
ALL_COMMUNITIES = "all"


def latest_landing(df: DataFrame, key: str, order: str = "fetched_at",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: its landing with the greatest ``order`` value.

    Landings that tie on ``(key, order)`` are exact copies, so any of them is the answer.
    The aggregate runs partially before the shuffle, so repeats in one input split are
    folded before they travel. Pass ``columns`` to keep the shuffle narrow.
    """
    return _pick_landing(df, key, order, columns, F.max, F.max_by)


def first_landing(df: DataFrame, key: str, order: str = "fetched_at",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: its landing with the least ``order`` value."""
    return _pick_landing(df, key, order, columns, F.min, F.min_by)


def _pick_landing(df, key, order, columns, extreme, extreme_by) -> DataFrame:
    cols = [c for c in (columns or df.columns) if c != key]
    payload = [c for c in cols if c != order]
    aggs = [extreme(order).alias(order)]
    if payload:
        aggs.append(extreme_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_row"))
    picked = df.groupBy(key).agg(*aggs)
    return picked.select(key, *[F.col(order) if c == order else F.col("_row").getField(c).alias(c)
                                for c in cols])


DELETED_TEXTS = ("[deleted]", "[removed]")


def erase_deleted(landings: DataFrame) -> DataFrame:
    """Comment landings without what the comment's latest landing no longer has.

    If the latest text says that the comment was deleted or removed, all its landings say
    so; if the latest author is missing, all are without. Everything else stays, and a
    second run changes nothing. Only short columns are shuffled to find the deletions,
    which are then joined to the landings as they lie.
    """
    text, gone = F.when(F.col("body").isin(*DELETED_TEXTS), F.col("body")), F.col("author").isNull()
    last = landings.select("comment_id", "fetched_at", text.alias("text"), gone.alias("gone")).groupBy("comment_id").agg(
        F.max_by(F.struct("text", "gone"), "fetched_at").alias("_last"))
    deleted = last.where("_last.text is not null or _last.gone")
    new = {"body": F.coalesce("_last.text", "body"), "author": F.when(F.coalesce("_last.gone", F.lit(False)), None).otherwise(F.col("author"))}
    return landings.join(deleted, "comment_id", "left").select(*[new[c].alias(c) if c in new else c for c in landings.columns])


def tracked_names(communities: DataFrame) -> DataFrame:
    """Display names of the tracked communities, as a one-column DataFrame ``name``."""
    return communities.where(F.col("tracked")).select(F.col("display_name").alias("name"))


def filter_communities(df: DataFrame, names, column: str = "subreddit") -> DataFrame:
    """Keep rows whose community equals a listed name after lower-casing both.

    ``names`` is a list of names or a one-column DataFrame of them. The single name ``all``
    keeps every row. A list becomes an ``IN`` predicate on the scan side; a DataFrame of any
    size is applied with a semi-join, which the planner sizes at run time.
    """
    if isinstance(names, DataFrame):
        lowered = names.select(F.lower(F.col(names.columns[0])).alias("_name")).distinct()
        return df.join(lowered, F.lower(F.col(column)) == F.col("_name"), "left_semi")
    names = list(names)
    if len(names) == 1 and names[0] == ALL_COMMUNITIES:
        return df
    lowered = sorted({n.lower() for n in names if n is not None})
    return df.where(F.lower(F.col(column)).isin(lowered))


def split_rejects(df: DataFrame, required) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)`` by required non-null columns, checked in the given order.

    ``required`` is a list of column names (reason ``missing_<name>``) or a mapping from
    column name to reason. Rejects keep every column plus ``reason``, the first check that
    failed; no row is lost or appears in both.
    """
    checks = required.items() if isinstance(required, dict) else [(c, f"missing_{c}") for c in required]
    reason = None
    for column, why in checks:
        test = F.col(column).isNull()
        reason = F.when(test, F.lit(why)) if reason is None else reason.when(test, F.lit(why))
    marked = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def with_event_time(df: DataFrame, seconds_col: str = "timestamp", output: str = "event_time") -> DataFrame:
    """Add the event time of epoch seconds as a timestamp (microsecond precision)."""
    return df.withColumn(output, event_time(F.col(seconds_col)))


def extract_preview(df: DataFrame, column: str = "preview", output: str = "preview") -> DataFrame:
    """Replace (or add) the preview image URL taken from a preview JSON column."""
    return df.withColumn(output, preview_url(F.col(column)))


def comment_reject_reason(author: Column, body: Column, post_known: Column) -> Column:
    """First failed check of a comment landing, or null when it passes."""
    return (F.when(author.isNull(), F.lit("missing_author"))
            .when(body.isNull(), F.lit("missing_body"))
            .when(~post_known, F.lit("unknown_post")))


def thread_id(link_id: Column) -> Column:
    """Post id of a thread from its ``t3_`` link id."""
    return F.regexp_replace(link_id, "^t3_", "")


def parent_comment_id(parent_id: Column) -> Column:
    """Comment id of a reply's parent, or null when the parent is the post itself."""
    return F.when(parent_id.startswith("t1_"), F.substring(parent_id, 4, 1 << 20))


def shape_comments(enriched: DataFrame) -> DataFrame:
    """Project enriched comments to the ten comment-message fields."""
    return enriched.select(
        F.col("created_utc").alias("timestamp"),
        F.col("comment_id").alias("id"),
        "body", "author", "subreddit_id", "subreddit", "ups",
        "parent_content", "submission_title", "submission_text",
    )


def shape_submissions(posts: DataFrame) -> DataFrame:
    """Project posts to the eleven post-message fields, preview reduced to its image URL."""
    return posts.select(
        F.col("created_utc").alias("timestamp"),
        F.col("post_id").alias("id"),
        "title",
        F.col("selftext").alias("text"),
        "author", "subreddit_id", "subreddit", "ups", "num_comments", "upvote_ratio",
        preview_url(F.col("preview")).alias("preview"),
    )


def decode_messages(records: DataFrame, schema=COMMENT_MESSAGE,
                    keep=("partition", "offset")) -> DataFrame:
    """Parse each record's JSON value against a fixed schema, permissively.

    Unknown fields are ignored and a field of the wrong type reads as null; a value that is
    not one whole JSON object gives all-null fields, and ``_is_object`` is then false.

    ``from_json`` turns numbers and objects into text where text is declared, and "NaN" into
    a number. A pattern finds the few records with a text field that holds neither a string
    nor null, and only they are parsed again with their types.
    """
    value = F.col("value")
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    mistyped = value.rlike(rf'"(?:{"|".join(texts)})"\s*+:\s*+[^"n]')
    # The parsed structs come out of a one-row generator: filters on their fields then stay
    # above it instead of being pushed down and re-parsing the JSON once per field.
    parsed_row = F.struct(F.when(is_json_object(value), F.from_json(value, schema)).alias("_m"),
                          F.when(mistyped, F.try_parse_json(value)).alias("_typed"))
    parsed = records.select(*[F.col(c) for c in keep], F.inline(F.array(parsed_row)))

    def checked(field: T.StructField) -> Column:
        found = F.col("_m").getField(field.name)
        if field.name in texts:
            return F.when(F.col("_m").isNull() | F.col("_typed").isNull(), found).otherwise(text_at(F.col("_typed"), f"$.{field.name}"))
        if isinstance(field.dataType, T.FractionalType):
            return F.when(F.abs(found) < float("inf"), found)  # NaN counts as larger
        return found

    return parsed.select(*[F.col(c) for c in keep], *[checked(f).alias(f.name) for f in schema.fields],
                         F.col("_m").isNotNull().alias("_is_object"))


def message_reject_reason(is_object: Column) -> Column:
    """First failed check of a decoded comment message, or null when it is valid."""
    return (F.when(~is_object, F.lit("unparseable"))
            .when(F.col("id").isNull(), F.lit("missing_id"))
            .when(usable_seconds(F.col("timestamp")).isNull(), F.lit("missing_time"))
            .when(F.col("subreddit").isNull(), F.lit("missing_subreddit"))
            .when(F.col("body").isNull(), F.lit("missing_body")))


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages that pass every check (a JSON object with id, time, community, body)."""
    return decoded.where(F.col("_is_object") & F.col("id").isNotNull()
                         & usable_seconds(F.col("timestamp")).isNotNull() & F.col("subreddit").isNotNull()
                         & F.col("body").isNotNull()).drop("_is_object")


def split_message_rejects(records: DataFrame, schema=COMMENT_MESSAGE):
    """``(valid, rejects)``: decoded valid messages and the raw invalid records with a reason.

    Every record lands in exactly one of the two.
    """
    decoded = decode_messages(records, schema, keep=("partition", "offset", "log_time", "value"))
    reason = message_reject_reason(F.col("_is_object"))
    valid = valid_messages(decoded).drop("value")
    rejects = decoded.select("partition", "offset", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull())
    return valid, rejects
