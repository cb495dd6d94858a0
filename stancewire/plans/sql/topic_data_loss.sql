-- Records there and records lost before them, per partition and hour of the log.
WITH g AS (SELECT "partition", log_time, "offset" - lag("offset", 1, -1) OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS lost
           FROM comment_messages)
SELECT "partition", date_trunc('hour', log_time) AS hour, count(*) AS records, sum(lost)::BIGINT AS lost
FROM g GROUP BY ALL
