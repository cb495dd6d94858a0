-- Votes per label and the label's share of all votes.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT label, sum(total_ups)::BIGINT AS total_ups FROM h GROUP BY label),
tot AS (SELECT sum(total_ups) AS t FROM s)
SELECT label, total_ups,
       CASE WHEN (SELECT t FROM tot) = 0 THEN NULL ELSE total_ups / (SELECT t FROM tot) END AS share
FROM s
