WITH q AS (SELECT DISTINCT Id, Tags FROM posts WHERE PostTypeId = 1),
t AS (SELECT DISTINCT Id, unnest(list_transform(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1), lambda x: lower(x))) AS tag FROM q)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_questions FROM t a JOIN t b ON a.Id = b.Id AND a.tag < b.tag GROUP BY 1, 2
