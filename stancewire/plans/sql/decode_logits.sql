-- Arg-max label of every stored model output.
WITH pr AS (
  SELECT *, CASE WHEN logits IS NULL OR len(logits) <> 3 OR list_count(logits) <> 3 THEN NULL
                 WHEN logits[1] >= logits[2] AND logits[1] >= logits[3] THEN 'neutral'
                 WHEN logits[2] >= logits[3] THEN 'with palestine'
                 ELSE 'with israel' END AS predicted
  FROM scored_comments)
SELECT score_id, comment_id, model_name, predicted FROM pr
