-- Hourly keys whose totals differ between the live table and a recount of the topic.
WITH live AS @merge_count_batches@, recount AS @stance_counts_backfill@,
k AS (SELECT date::TIMESTAMP AS date, subreddit, label FROM live
      UNION SELECT date::TIMESTAMP, subreddit, label FROM recount)
SELECT k.date, k.subreddit, k.label, coalesce(l.comments_count, 0) AS live_comments,
       coalesce(r.comments_count, 0) AS recount_comments, l.total_ups AS live_ups, r.total_ups AS recount_ups,
       coalesce(r.comments_count, 0) - coalesce(l.comments_count, 0) AS missing
FROM k
LEFT JOIN live l ON l.date::TIMESTAMP = k.date AND l.subreddit = k.subreddit AND l.label = k.label
LEFT JOIN recount r ON r.date::TIMESTAMP = k.date AND r.subreddit = k.subreddit AND r.label = k.label
WHERE l.label IS NULL OR r.label IS NULL OR l.comments_count <> r.comments_count
   OR l.total_ups IS DISTINCT FROM r.total_ups
