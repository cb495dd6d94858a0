-- Lower-case word tokens of each current post's title and text.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
SELECT post_id,
       list_transform(regexp_extract_all(title || ' ' || coalesce(selftext, ''), '[\p{L}\p{N}]+(?:[-/][\p{L}\p{N}]+)*'),
                      lambda t: lower(replace(t, 'İ', 'i' || chr(775)))) AS tokens
FROM p
