-- Truth against predicted label per model, all nine cells.
WITH pr AS (
  SELECT *, CASE WHEN logits IS NULL OR len(logits) <> 3 OR list_count(logits) <> 3 THEN NULL
                 WHEN logits[1] >= logits[2] AND logits[1] >= logits[3] THEN 'neutral'
                 WHEN logits[2] >= logits[3] THEN 'with palestine'
                 ELSE 'with israel' END AS predicted
  FROM scored_comments), u AS (SELECT * FROM pr WHERE truth IS NOT NULL AND predicted IS NOT NULL), labels(label, pos) AS (VALUES ('neutral', 1), ('with palestine', 2), ('with israel', 3)),
models AS (SELECT DISTINCT model_name FROM u),
cells AS (SELECT m.model_name, t.label AS truth, p.label AS predicted
          FROM models m CROSS JOIN labels t CROSS JOIN labels p)
SELECT c.model_name, c.truth, c.predicted,
       (SELECT count(*) FROM u WHERE u.model_name = c.model_name AND u.truth = c.truth
                                 AND u.predicted = c.predicted) AS n
FROM cells c
