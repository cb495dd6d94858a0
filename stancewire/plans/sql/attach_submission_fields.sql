-- Each current comment of a landed post with that post's current title and text.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1), p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
SELECT c.comment_id, c.link_id, p.title AS submission_title, p.selftext AS submission_text
FROM c JOIN p ON p.post_id = regexp_replace(c.link_id, '^t3_', '')
