"""SQL statements of the feed jobs' results, given each post's topic relevance.

DuckDB dialect, over the landed tables plus a table ``relevance(post_id, relevant,
matched)`` that states each current post's relevance (SQL has no Porter stemmer, so it is
computed separately and supplied). The tests compare each feed job with its statement.
"""

LATEST_C = ("SELECT * FROM comment_feed QUALIFY row_number() OVER "
            "(PARTITION BY comment_id ORDER BY fetched_at DESC) = 1")
LATEST_P = ("SELECT * FROM post_feed QUALIFY row_number() OVER "
            "(PARTITION BY post_id ORDER BY fetched_at DESC) = 1")


ON_TOPIC_MESSAGES_SQL = f"""
WITH c AS ({LATEST_C}), p AS ({LATEST_P})
SELECT c.created_utc AS "timestamp", c.comment_id AS id, c.body, c.author, c.subreddit_id,
       c.subreddit, c.ups, par.body AS parent_content, p.title AS submission_title,
       p.selftext AS submission_text
FROM c
JOIN p ON p.post_id = regexp_replace(c.link_id, '^t3_', '')
JOIN relevance r ON r.post_id = p.post_id AND r.relevant
LEFT JOIN c AS par ON starts_with(c.parent_id, 't1_') AND par.comment_id = substr(c.parent_id, 4)
WHERE lower(c.subreddit) IN (SELECT lower(display_name) FROM communities WHERE tracked)
  AND c.author IS NOT NULL AND c.body IS NOT NULL
"""

LABELLED_MESSAGES_SQL = f"""
WITH m AS ({ON_TOPIC_MESSAGES_SQL}),
p AS (SELECT *, 'title of the post: ' || coalesce(submission_title, '') || chr(10) || 'post: '
               || coalesce(submission_text, '') || '. ' || coalesce(parent_content, '') || chr(10)
               || 'comment: ' || body AS prompt FROM m),
t AS (SELECT *, regexp_extract_all(lower(replace(prompt, 'İ', 'i' || chr(775))),
                                   '[\\p{{L}}\\p{{N}}]+(?:[-/][\\p{{L}}\\p{{N}}]+)*') AS toks FROM p),
n AS (SELECT *,
        len(list_filter(toks, lambda x: x IN ('report', 'update', 'says', 'according', 'statement'))) AS n0,
        len(list_filter(toks, lambda x: x IN ('ceasefire', 'occupation', 'siege', 'refugees', 'blockade'))) AS n1,
        len(list_filter(toks, lambda x: x IN ('hostages', 'security', 'defense', 'rockets', 'terror'))) AS n2
      FROM t)
SELECT m2.*, CASE WHEN n0 >= n1 AND n0 >= n2 THEN 'neutral'
                  WHEN n1 >= n2 THEN 'with palestine' ELSE 'with israel' END AS label,
       c.parent_id, c.link_id
FROM n AS m2 JOIN ({LATEST_C}) AS c ON c.comment_id = m2.id
"""

FEED_RESULTS_SQL = {
    "relevant_posts": "SELECT post_id, relevant, matched FROM relevance",
    "ingest_comment_feed": ON_TOPIC_MESSAGES_SQL,
    "stance_counts_from_feed": f"""
        WITH l AS ({LABELLED_MESSAGES_SQL})
        SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS date, subreddit, label,
               count(*) AS comments_count, sum(ups)::BIGINT AS total_ups
        FROM l GROUP BY ALL""",
    "thread_stance_summary": f"""
        WITH l AS ({LABELLED_MESSAGES_SQL}),
        s AS (SELECT regexp_replace(link_id, '^t3_', '') AS post_id,
                     count(*) FILTER (WHERE label = 'neutral') AS neutral,
                     count(*) FILTER (WHERE label = 'with palestine') AS with_palestine,
                     count(*) FILTER (WHERE label = 'with israel') AS with_israel
              FROM l GROUP BY 1)
        SELECT *, CASE WHEN neutral >= with_palestine AND neutral >= with_israel THEN 'neutral'
                       WHEN with_palestine >= with_israel THEN 'with palestine'
                       ELSE 'with israel' END AS leaning
        FROM s""",
    "reply_stance_pairs": f"""
        WITH l AS ({LABELLED_MESSAGES_SQL}),
        labels(x) AS (VALUES ('neutral'), ('with palestine'), ('with israel')),
        pairs AS (SELECT par.label AS parent_label, r.label AS reply_label
                  FROM l AS r JOIN l AS par ON starts_with(r.parent_id, 't1_')
                                           AND par.id = substr(r.parent_id, 4))
        SELECT a.x AS parent_label, b.x AS reply_label,
               (SELECT count(*) FROM pairs WHERE parent_label = a.x AND reply_label = b.x) AS pairs
        FROM labels a CROSS JOIN labels b""",
    "community_relevance_rate": f"""
        WITH c AS ({LATEST_C}),
        j AS (SELECT c.comment_id, lower(c.subreddit) AS lname, coalesce(r.relevant, false) AS rel
              FROM c LEFT JOIN relevance r ON r.post_id = regexp_replace(c.link_id, '^t3_', '')),
        s AS (SELECT t.display_name AS subreddit,
                     (SELECT count(*) FROM j WHERE lname = lower(t.display_name)) AS comments,
                     (SELECT count(*) FROM j WHERE lname = lower(t.display_name) AND rel) AS relevant
              FROM communities t WHERE t.tracked)
        SELECT subreddit, comments, relevant,
               CASE WHEN comments = 0 THEN NULL ELSE relevant / comments END AS share
        FROM s""",
    "keyword_hits": """
        WITH k(keyword) AS (VALUES ('israel'), ('palestine'), ('hamas'), ('ghaza'), ('jerusalem'),
                                   ('zionist'), ('zionism'), ('palestinian'), ('israeli'), ('al-aqsa'))
        SELECT keyword,
               (SELECT count(*) FROM relevance WHERE list_contains(matched, keyword)) AS posts,
               (SELECT count(*) FROM relevance WHERE list_contains(matched, keyword))
                 / (SELECT count(*) FROM relevance) AS share
        FROM k""",
    "keyword_trend": f"""
        WITH p AS ({LATEST_P}),
        e AS (SELECT p.post_id, to_timestamp(floor(p.created_utc / 86400) * 86400) AS day,
                     unnest(r.matched) AS keyword
              FROM p JOIN relevance r USING (post_id))
        SELECT day, keyword, count(DISTINCT post_id) AS posts FROM e GROUP BY ALL""",
    "daily_topic_intensity": f"""
        WITH c AS ({LATEST_C}),
        t AS (SELECT display_name, lower(display_name) AS lname FROM communities WHERE tracked),
        j AS (SELECT to_timestamp(floor(c.created_utc / 86400) * 86400) AS day, t.display_name AS subreddit,
                     coalesce(r.relevant, false) AS rel
              FROM c JOIN t ON lower(c.subreddit) = t.lname
              LEFT JOIN relevance r ON r.post_id = regexp_replace(c.link_id, '^t3_', ''))
        SELECT day, subreddit, count(*) AS comments, count(*) FILTER (WHERE rel) AS on_topic,
               count(*) FILTER (WHERE rel) / count(*) AS share
        FROM j GROUP BY ALL""",
}
