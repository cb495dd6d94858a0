-- Hourly counts where each message id counts once, at its first copy in log order.
WITH r AS (
  SELECT "partition", "offset", log_time, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM comment_messages),
d AS (
  SELECT "partition", "offset", log_time, value, j IS NOT NULL AS is_object,
         CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j->>'$.timestamp')::DOUBLE END AS "timestamp",
         CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS id,
         CASE WHEN json_type(j, '$.body') = 'VARCHAR' THEN j->>'$.body' END AS body,
         CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN j->>'$.author' END AS author,
         CASE WHEN json_type(j, '$.subreddit_id') = 'VARCHAR' THEN j->>'$.subreddit_id' END AS subreddit_id,
         CASE WHEN json_type(j, '$.subreddit') = 'VARCHAR' THEN j->>'$.subreddit' END AS subreddit,
         CASE WHEN json_type(j, '$.ups') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(j->>'$.ups' AS INTEGER) END AS ups,
         CASE WHEN json_type(j, '$.parent_content') = 'VARCHAR' THEN j->>'$.parent_content' END AS parent_content,
         CASE WHEN json_type(j, '$.submission_title') = 'VARCHAR' THEN j->>'$.submission_title' END AS submission_title,
         CASE WHEN json_type(j, '$.submission_text') = 'VARCHAR' THEN j->>'$.submission_text' END AS submission_text
  FROM r),
v AS (
  SELECT * FROM d
  WHERE is_object AND id IS NOT NULL AND "timestamp" IS NOT NULL AND subreddit IS NOT NULL
    AND body IS NOT NULL),
first_copy AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time, "partition", "offset") = 1),
p AS (
  SELECT *, 'title of the post: ' || coalesce(submission_title, '') || chr(10) || 'post: '
            || coalesce(submission_text, '') || '. ' || coalesce(parent_content, '') || chr(10)
            || 'comment: ' || body AS prompt
  FROM first_copy),
t AS (
  SELECT *, regexp_extract_all(lower(replace(prompt, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+(?:[-/][\p{L}\p{N}]+)*') AS toks FROM p),
n AS (
  SELECT *,
         len(list_filter(toks, lambda x: x IN ('report', 'update', 'says', 'according', 'statement'))) AS n0,
         len(list_filter(toks, lambda x: x IN ('ceasefire', 'occupation', 'siege', 'refugees', 'blockade'))) AS n1,
         len(list_filter(toks, lambda x: x IN ('hostages', 'security', 'defense', 'rockets', 'terror'))) AS n2
  FROM t),
l AS (
  SELECT *, CASE WHEN n0 >= n1 AND n0 >= n2 THEN 'neutral'
                 WHEN n1 >= n2 THEN 'with palestine' ELSE 'with israel' END AS label
  FROM n)
SELECT to_timestamp(floor("timestamp" / 3600) * 3600) AS date, subreddit, label,
       count(id) AS comments_count, sum(ups)::BIGINT AS total_ups
FROM l GROUP BY ALL
