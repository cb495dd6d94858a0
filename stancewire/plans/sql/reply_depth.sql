-- Depth of each current comment in its reply tree and its top-level ancestor, by walking up.
WITH RECURSIVE c AS (
  SELECT * FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
walk(start_id, cur, depth) AS (
  SELECT comment_id, comment_id, 1 FROM c
  UNION ALL
  SELECT w.start_id, p.comment_id, w.depth + 1
  FROM walk w JOIN c AS cc ON cc.comment_id = w.cur
              JOIN c AS p ON starts_with(cc.parent_id, 't1_') AND p.comment_id = substr(cc.parent_id, 4)
  WHERE w.depth <= (SELECT count(*) FROM c)),
top AS (
  SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start_id)
SELECT t.start_id AS comment_id,
       CASE WHEN starts_with(c.parent_id, 't3_') THEN t.depth END::INTEGER AS depth,
       CASE WHEN starts_with(c.parent_id, 't3_') THEN t.cur END AS root_id
FROM top t JOIN c ON c.comment_id = t.cur
