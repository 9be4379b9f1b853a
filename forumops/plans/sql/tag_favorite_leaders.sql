WITH q AS (SELECT DISTINCT Id, Tags, FavoriteCount FROM posts WHERE PostTypeId = 1),
t AS (SELECT DISTINCT Id, FavoriteCount, unnest(list_transform(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1), lambda x: lower(x))) AS tag FROM q)
SELECT tag, Id AS question_id, FavoriteCount AS favorite_count FROM t
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY FavoriteCount DESC NULLS LAST, Id) = 1
