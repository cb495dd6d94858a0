-- Every comment id at its newest landing.
SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
