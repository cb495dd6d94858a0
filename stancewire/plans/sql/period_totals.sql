-- Comments, votes and hours spanned over the whole hourly table.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1)
SELECT coalesce(sum(comments_count), 0)::BIGINT AS comments, sum(total_ups)::BIGINT AS total_ups,
       min(date) AS first_hour, max(date) AS last_hour, count(DISTINCT date) AS hours
FROM h
