-- Every post id at its newest landing.
SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
