-- Communities that share commenters, compared author by author.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
m AS (SELECT DISTINCT lower(subreddit) AS s, author FROM c WHERE author IS NOT NULL),
n AS (SELECT s, count(*) AS n FROM m GROUP BY s),
p AS (SELECT a.s AS community_a, b.s AS community_b, count(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.s < b.s GROUP BY ALL)
SELECT community_a, community_b, shared, x.n AS authors_a, y.n AS authors_b,
       shared / (x.n + y.n - shared)::DOUBLE AS overlap
FROM p JOIN n x ON x.s = community_a JOIN n y ON y.s = community_b
