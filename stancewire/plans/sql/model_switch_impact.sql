-- Hourly counts under two models' stored labels, for messages that both have labelled.
WITH v AS (
  SELECT l.id, c.log_time, l."partition", l."offset", try_cast(c.value AS JSON) AS j
  FROM @label_messages@ AS l JOIN comment_messages c ON c."partition" = l."partition" AND c."offset" = l."offset"),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time, "partition", "offset") = 1),
s AS (SELECT s.comment_id, s.model_name, d.predicted FROM scored_comments s JOIN @decode_logits@ AS d USING (score_id)
      QUALIFY row_number() OVER (PARTITION BY s.comment_id, s.model_name ORDER BY s.scored_at DESC, s.score_id DESC) = 1),
b AS (SELECT to_timestamp(floor((j->>'$.timestamp')::DOUBLE / 3600) * 3600) AS date, j->>'$.subreddit' AS subreddit,
             x.predicted AS a, y.predicted AS b
      FROM f JOIN s x ON x.comment_id = f.id AND x.model_name = 'stance-base-v1' AND x.predicted IS NOT NULL
             JOIN s y ON y.comment_id = f.id AND y.model_name = 'stance-base-v2' AND y.predicted IS NOT NULL),
u AS (SELECT date, subreddit, a AS label, 1 AS a1, 0 AS b1 FROM b
      UNION ALL SELECT date, subreddit, b, 0, 1 FROM b)
SELECT date, subreddit, label, sum(a1)::BIGINT AS comments_a, sum(b1)::BIGINT AS comments_b,
       (sum(b1) - sum(a1))::BIGINT AS change
FROM u GROUP BY ALL
