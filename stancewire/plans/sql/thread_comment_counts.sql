-- Per thread: comments, distinct authors, votes, first and last comment time.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT link_id, count(*) AS comments, count(DISTINCT author) AS authors,
       sum(ups)::BIGINT AS ups,
       to_timestamp(min(created_utc)) AS first_created,
       to_timestamp(max(created_utc)) AS last_created
FROM c GROUP BY link_id
