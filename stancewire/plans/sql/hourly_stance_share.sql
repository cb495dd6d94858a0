-- Share of each label among all comments of each hour.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT date, label, sum(comments_count)::BIGINT AS comments FROM h GROUP BY ALL)
SELECT date, label, comments, comments / sum(comments) OVER (PARTITION BY date) AS share FROM s
