-- Comment landings whose community is tracked, compared without regard to case.
SELECT f.*
FROM comment_feed f
WHERE lower(f.subreddit) IN (SELECT lower(display_name) FROM communities WHERE tracked)
