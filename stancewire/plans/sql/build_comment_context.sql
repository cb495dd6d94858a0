-- Title, post and comment of every valid message.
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
    AND body IS NOT NULL)
SELECT "partition", "offset", coalesce(submission_title, '') AS title,
       coalesce(submission_text, '') || '. ' || coalesce(parent_content, '') AS post, body AS comment
FROM v
