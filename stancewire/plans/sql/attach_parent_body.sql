-- Each current comment with the body of its parent comment, when the parent landed.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT c.comment_id, c.parent_id, p.body AS parent_content
FROM c LEFT JOIN c AS p
  ON starts_with(c.parent_id, 't1_') AND p.comment_id = substr(c.parent_id, 4)
