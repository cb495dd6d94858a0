-- The 500 comments without an annotation whose two greatest logits are closest.
WITH v AS (
  SELECT l.id, c.log_time, l."partition", l."offset" FROM @label_messages@ AS l
  JOIN comment_messages c ON c."partition" = l."partition" AND c."offset" = l."offset"),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time, "partition", "offset") = 1),
s AS (SELECT comment_id, list_reverse_sort(logits) AS z, logits FROM scored_comments WHERE model_name = 'stance-base-v1'
      QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY scored_at DESC, score_id DESC) = 1),
m AS (SELECT f.*, CASE WHEN z[1] = z[2] THEN 0.0::DOUBLE ELSE z[1] - z[2] END AS margin
      FROM f JOIN s ON s.comment_id = f.id
      WHERE len(logits) = 3 AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0
        AND f.id NOT IN (SELECT comment_id FROM scored_comments WHERE truth IS NOT NULL)),
r AS (SELECT *, row_number() OVER (ORDER BY margin, id)::INTEGER AS rank FROM m)
SELECT r.rank, r.id AS comment_id, t.title, t.post, t.comment, r.margin
FROM r JOIN @build_comment_context@ AS t ON t."partition" = r."partition" AND t."offset" = r."offset"
WHERE r.rank <= 500
