-- Per community: comments, those first landing over 15 minutes late, the worst lag.
WITH f AS (SELECT * FROM comment_feed
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at) = 1)
SELECT subreddit, count(*) AS comments,
       count(*) FILTER (WHERE epoch_us(fetched_at) / 1e6 - created_utc > 900) AS late,
       max(epoch_us(fetched_at) / 1e6 - created_utc) AS max_lag
FROM f GROUP BY subreddit
