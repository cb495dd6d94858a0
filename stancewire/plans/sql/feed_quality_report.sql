-- Per community as landed: landings, comments, repeats, refetches, defects of latest landings.
WITH per_comment AS (
  SELECT subreddit, comment_id, count(*) AS landings,
         count(DISTINCT fetched_at) AS fetches
  FROM comment_feed GROUP BY ALL),
latest AS (
  SELECT subreddit, comment_id, author IS NULL AS no_author,
         (body IS NULL OR body IN ('[deleted]', '[removed]')) AS deleted_body, ups IS NULL AS no_ups
  FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY subreddit, comment_id ORDER BY fetched_at DESC) = 1),
whole AS (
  SELECT subreddit, count(*) AS landings, count(DISTINCT comment_id) AS comments,
         count(*) - count(DISTINCT (comment_id, created_utc, fetched_at, body, author,
                                    subreddit_id, subreddit, ups, parent_id, link_id)) AS exact_repeats
  FROM comment_feed GROUP BY subreddit)
SELECT w.subreddit, w.landings, w.comments, w.exact_repeats::BIGINT AS exact_repeats,
       (SELECT count(*) FROM per_comment pc WHERE pc.subreddit = w.subreddit AND pc.fetches > 1) AS refetched,
       (SELECT count(*) FROM latest l WHERE l.subreddit = w.subreddit AND l.no_author) AS no_author,
       (SELECT count(*) FROM latest l WHERE l.subreddit = w.subreddit AND l.deleted_body) AS deleted_body,
       (SELECT count(*) FROM latest l WHERE l.subreddit = w.subreddit AND l.no_ups) AS no_ups
FROM whole w
