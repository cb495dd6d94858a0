-- All comment landings, without texts and authors that the comment's latest landing lacks.
WITH last AS (SELECT comment_id, body, author FROM comment_feed
              QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT f.comment_id, f.created_utc, f.fetched_at,
       CASE WHEN l.body IN ('[deleted]', '[removed]') THEN l.body ELSE f.body END AS body,
       CASE WHEN l.author IS NOT NULL THEN f.author END AS author,
       f.subreddit_id, f.subreddit, f.ups, f.parent_id, f.link_id
FROM comment_feed f JOIN last l USING (comment_id)
