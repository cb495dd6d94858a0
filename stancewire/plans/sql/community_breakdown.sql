-- Comments and share per community, flagging the largest.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT subreddit, sum(comments_count)::BIGINT AS comments FROM h GROUP BY subreddit),
top AS (SELECT subreddit FROM s ORDER BY comments DESC, subreddit LIMIT 1)
SELECT subreddit, comments, comments / (SELECT sum(comments) FROM s) AS share,
       subreddit = (SELECT subreddit FROM top) AS top
FROM s
