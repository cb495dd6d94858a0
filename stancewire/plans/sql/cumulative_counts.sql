-- Comments per hour and label with the label's running total.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT date, label, sum(comments_count)::BIGINT AS comments FROM h GROUP BY ALL)
SELECT date, label, comments,
       (SELECT sum(comments) FROM s s2 WHERE s2.label = s.label AND s2.date <= s.date)::BIGINT AS cumulative
FROM s
