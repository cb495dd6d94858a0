-- Comments, authors and votes per hour and community before any topic filter.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT to_timestamp(floor(created_utc / 3600) * 3600) AS hour, subreddit,
       count(*) AS comments, count(DISTINCT author) AS authors, sum(ups)::BIGINT AS ups
FROM c GROUP BY ALL
