-- The three busiest threads of each hour by comments created in it.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
t AS (SELECT to_timestamp(floor(created_utc / 3600) * 3600) AS hour, link_id, count(*) AS comments
      FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY comments DESC, link_id) AS rnk FROM t)
SELECT hour, rnk::INTEGER AS rank, link_id, comments FROM r WHERE rnk <= 3
