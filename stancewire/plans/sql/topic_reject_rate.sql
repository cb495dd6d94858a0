-- Per hour of the log: records, valid ones, rejects by reason and the rejected share.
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
j2 AS (
  SELECT to_timestamp(floor(epoch_us(log_time) / 3600000000) * 3600) AS hour,
         CASE WHEN NOT is_object THEN 'unparseable' WHEN id IS NULL THEN 'missing_id'
              WHEN "timestamp" IS NULL THEN 'missing_time' WHEN subreddit IS NULL THEN 'missing_subreddit'
              WHEN body IS NULL THEN 'missing_body' END AS reason
  FROM d)
SELECT hour, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE reason = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE reason = 'missing_time') AS missing_time,
       count(*) FILTER (WHERE reason = 'missing_subreddit') AS missing_subreddit,
       count(*) FILTER (WHERE reason = 'missing_body') AS missing_body,
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS reject_share
FROM j2 GROUP BY hour
