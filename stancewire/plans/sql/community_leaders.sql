-- Top five communities by comments.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT subreddit, sum(comments_count)::BIGINT AS comments FROM h GROUP BY subreddit)
SELECT (row_number() OVER (ORDER BY comments DESC, subreddit))::INTEGER AS rank, subreddit, comments
FROM s ORDER BY comments DESC, subreddit LIMIT 5
