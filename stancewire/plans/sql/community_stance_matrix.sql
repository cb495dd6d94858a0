-- Per community and label, comments and share of the community.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT subreddit, label, sum(comments_count)::BIGINT AS comments FROM h GROUP BY ALL)
SELECT subreddit, label, comments, comments / sum(comments) OVER (PARTITION BY subreddit) AS share FROM s
