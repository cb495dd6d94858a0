-- Preview image URL of every post landing.
SELECT post_id, fetched_at,
       CASE WHEN json_valid(preview) AND json_type(preview) = 'OBJECT'
                 AND json_type(preview, '$.images[0].source.url') = 'VARCHAR'
            THEN json_extract_string(preview, '$.images[0].source.url') END AS preview_url
FROM post_feed
