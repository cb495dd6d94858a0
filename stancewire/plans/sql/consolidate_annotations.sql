-- One row per annotated text, with the stance that most annotations give it.
WITH a AS (SELECT *, lower(regexp_replace(stance, '^\s+|\s+$', '', 'g')) AS s FROM stance_examples),
t AS (SELECT min(example_id) AS example_id, title, post, comment,
             count(*) FILTER (s = 'neutral') AS n, count(*) FILTER (s = 'with palestine') AS p,
             count(*) FILTER (s = 'with israel') AS i
      FROM a GROUP BY title, post, comment)
SELECT example_id, title, post, comment,
       CASE WHEN n > p AND n > i THEN 'neutral' WHEN p > n AND p > i THEN 'with palestine'
            WHEN i > n AND i > p THEN 'with israel' END AS stance,
       n + p + i AS votes,
       CASE WHEN n + p + i > 0 THEN greatest(n, p, i)::DOUBLE / (n + p + i) END AS agreement
FROM t
