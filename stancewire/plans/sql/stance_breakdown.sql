-- Comments and share per label, flagging the largest.
WITH h AS (
  SELECT date, subreddit, label, comments_count, total_ups, batch_id FROM count_batches
  QUALIFY row_number() OVER (PARTITION BY date, subreddit, label ORDER BY batch_id DESC) = 1),
s AS (SELECT label, sum(comments_count)::BIGINT AS comments FROM h GROUP BY label),
top AS (SELECT label FROM s ORDER BY comments DESC, label LIMIT 1)
SELECT label, comments, comments / (SELECT sum(comments) FROM s) AS share,
       label = (SELECT label FROM top) AS top
FROM s
