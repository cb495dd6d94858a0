-- The upsert log with all batches older than a day before its end folded into one row per key.
WITH c AS (SELECT max(batch_id) AS cut FROM count_batches
           WHERE written_at <= (SELECT max(written_at) FROM count_batches) - INTERVAL 24 HOURS),
r AS (SELECT DISTINCT * FROM count_batches)
SELECT r.* FROM r, c
QUALIFY batch_id > coalesce(cut, -1)
     OR row_number() OVER (PARTITION BY date, subreddit, label, batch_id > coalesce(cut, -1) ORDER BY batch_id DESC) = 1
