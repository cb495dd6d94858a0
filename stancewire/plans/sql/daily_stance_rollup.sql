-- Hourly table rolled up to UTC days per community and label.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1)
SELECT to_timestamp(floor(epoch(date) / 86400) * 86400) AS day, subreddit, label,
       sum(comments_count)::BIGINT AS comments, sum(total_ups)::BIGINT AS total_ups, count(*) AS hours
FROM h GROUP BY ALL
