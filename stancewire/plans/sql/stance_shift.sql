-- Hour-over-hour change in comments per label.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT date, label, sum(comments_count)::BIGINT AS comments FROM h GROUP BY ALL)
SELECT s.date, s.label, s.comments, coalesce(p.comments, 0)::BIGINT AS previous,
       (s.comments - coalesce(p.comments, 0))::BIGINT AS change
FROM s LEFT JOIN s AS p ON p.label = s.label AND p.date = s.date - INTERVAL 1 HOUR
