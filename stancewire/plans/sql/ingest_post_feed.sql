-- Post messages of tracked communities with an author, preview reduced to its image URL.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
SELECT created_utc AS "timestamp", post_id AS id, title, selftext AS "text", author,
       subreddit_id, subreddit, ups, num_comments, upvote_ratio,
       CASE WHEN json_valid(preview) AND json_type(preview) = 'OBJECT'
                 AND json_type(preview, '$.images[0].source.url') = 'VARCHAR'
            THEN json_extract_string(preview, '$.images[0].source.url') END AS preview
FROM p
WHERE lower(subreddit) IN (SELECT lower(display_name) FROM communities WHERE tracked)
  AND author IS NOT NULL
