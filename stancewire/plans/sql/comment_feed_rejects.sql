-- Current comments that fail ingestion, with the first failed check.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
judged AS (
  SELECT comment_id, fetched_at,
         CASE WHEN author IS NULL THEN 'missing_author'
              WHEN body IS NULL THEN 'missing_body'
              WHEN regexp_replace(link_id, '^t3_', '') NOT IN (SELECT post_id FROM post_feed)
                THEN 'unknown_post' END AS reason
  FROM c)
SELECT comment_id, reason, fetched_at FROM judged WHERE reason IS NOT NULL
