-- Per model: per-label precision, recall, F1, support; accuracy and averages.
WITH pr AS (
  SELECT *, CASE WHEN logits IS NULL OR len(logits) <> 3 OR list_count(logits) <> 3 THEN NULL
                 WHEN logits[1] >= logits[2] AND logits[1] >= logits[3] THEN 'neutral'
                 WHEN logits[2] >= logits[3] THEN 'with palestine'
                 ELSE 'with israel' END AS predicted
  FROM scored_comments), u AS (SELECT * FROM pr WHERE truth IS NOT NULL AND predicted IS NOT NULL), labels(label, pos) AS (VALUES ('neutral', 1), ('with palestine', 2), ('with israel', 3)),
models AS (SELECT model_name, count(*) AS used,
                  count(*) FILTER (WHERE truth = predicted) AS correct FROM u GROUP BY model_name),
per AS (
  SELECT m.model_name, l.label, l.pos, m.used,
         (SELECT count(*) FROM u WHERE u.model_name = m.model_name AND truth = l.label AND predicted = l.label) AS tp,
         (SELECT count(*) FROM u WHERE u.model_name = m.model_name AND predicted = l.label) AS npred,
         (SELECT count(*) FROM u WHERE u.model_name = m.model_name AND truth = l.label) AS ntrue
  FROM models m CROSS JOIN labels l),
met AS (
  SELECT *, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
            CASE WHEN ntrue = 0 THEN 0.0 ELSE tp / ntrue END AS recall
  FROM per),
met2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM met)
SELECT model_name, label AS "row", precision, recall, f1, ntrue AS support FROM met2
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, CASE WHEN used = 0 THEN 0.0 ELSE correct / used END, used FROM models
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(used) FROM met2 GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg',
       CASE WHEN sum(ntrue) = 0 THEN 0.0 ELSE sum(precision * ntrue) / sum(ntrue) END,
       CASE WHEN sum(ntrue) = 0 THEN 0.0 ELSE sum(recall * ntrue) / sum(ntrue) END,
       CASE WHEN sum(ntrue) = 0 THEN 0.0 ELSE sum(f1 * ntrue) / sum(ntrue) END,
       any_value(used)
FROM met2 GROUP BY model_name
