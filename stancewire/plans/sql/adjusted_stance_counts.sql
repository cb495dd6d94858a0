-- Comments per community and label, and the same shared out by what the label has meant.
WITH v AS (
  SELECT l.id, c.log_time, l."partition", l."offset", try_cast(c.value AS JSON)->>'$.subreddit' AS subreddit
  FROM @label_messages@ AS l JOIN comment_messages c ON c."partition" = l."partition" AND c."offset" = l."offset"),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time, "partition", "offset") = 1),
s AS (SELECT s.comment_id, d.predicted FROM scored_comments s JOIN @decode_logits@ AS d USING (score_id)
      WHERE s.model_name = 'stance-base-v1'
      QUALIFY row_number() OVER (PARTITION BY s.comment_id ORDER BY s.scored_at DESC, s.score_id DESC) = 1),
c AS (SELECT subreddit, predicted, count(*) AS n FROM f JOIN s ON s.comment_id = f.id WHERE predicted IS NOT NULL GROUP BY ALL),
x AS (SELECT truth, predicted, n, sum(n) OVER (PARTITION BY predicted) AS total
      FROM (@confusion_matrix@) WHERE model_name = 'stance-base-v1'),
l AS (SELECT unnest(['neutral', 'with palestine', 'with israel']) AS label)
SELECT g.subreddit, l.label, coalesce(sum(c.n) FILTER (c.predicted = l.label), 0)::BIGINT AS comments,
       sum(c.n * CASE WHEN coalesce(x.total, 0) > 0 THEN x.n / x.total WHEN c.predicted = l.label THEN 1 ELSE 0 END)::DOUBLE AS adjusted
FROM (SELECT DISTINCT subreddit FROM c) g CROSS JOIN l JOIN c ON c.subreddit = g.subreddit
LEFT JOIN x ON x.truth = l.label AND x.predicted = c.predicted
GROUP BY ALL
