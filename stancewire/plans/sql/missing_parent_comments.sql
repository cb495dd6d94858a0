-- Replies whose parent comment never landed.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT comment_id, substr(parent_id, 4) AS missing_parent, subreddit
FROM c
WHERE starts_with(parent_id, 't1_')
  AND substr(parent_id, 4) NOT IN (SELECT comment_id FROM comment_feed)
