-- How labels of two model versions pair up on the same comments.
WITH pr AS (
  SELECT *, CASE WHEN logits IS NULL OR len(logits) <> 3 OR list_count(logits) <> 3 THEN NULL
                 WHEN logits[1] >= logits[2] AND logits[1] >= logits[3] THEN 'neutral'
                 WHEN logits[2] >= logits[3] THEN 'with palestine'
                 ELSE 'with israel' END AS predicted
  FROM scored_comments),
a AS (SELECT DISTINCT comment_id, predicted AS label_a FROM pr
      WHERE model_name = 'stance-base-v1' AND predicted IS NOT NULL),
b AS (SELECT DISTINCT comment_id, predicted AS label_b FROM pr
      WHERE model_name = 'stance-base-v2' AND predicted IS NOT NULL)
SELECT label_a, label_b, count(DISTINCT comment_id) AS comments
FROM a JOIN b USING (comment_id) GROUP BY ALL
