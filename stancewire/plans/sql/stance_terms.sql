-- Every word of every stance's comments, with its share there and its lift over all comments.
WITH m AS (
  SELECT l.label, unnest(list_distinct(list_transform(
           regexp_extract_all(try_cast(c.value AS JSON)->>'$.body', '[\p{L}\p{N}]+(?:[-/][\p{L}\p{N}]+)*'),
           lambda t: lower(replace(t, 'İ', 'i' || chr(775)))))) AS term
  FROM @label_messages@ AS l JOIN comment_messages c ON c."partition" = l."partition" AND c."offset" = l."offset"),
n AS (SELECT label, count(*) AS n FROM @label_messages@ GROUP BY label),
t AS (SELECT label, term, count(*) AS comments FROM m GROUP BY label, term),
e AS (SELECT term, sum(comments) AS every FROM t GROUP BY term)
SELECT label, term, comments, comments / n::DOUBLE AS share,
       (comments / n::DOUBLE) / (every / (SELECT sum(n) FROM n)::DOUBLE) AS lift
FROM t JOIN n USING (label) JOIN e USING (term)
