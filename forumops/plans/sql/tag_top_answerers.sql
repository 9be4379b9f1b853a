WITH q AS (SELECT DISTINCT Id, lower(unnest(regexp_extract_all(Tags, '<([^<>]*)>', 1))) AS tag FROM posts WHERE PostTypeId = 1),
a AS (SELECT DISTINCT Id, ParentId, OwnerUserId, Score FROM posts WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL),
t AS (SELECT tag, OwnerUserId AS user_id, CAST(coalesce(sum(Score), 0) AS BIGINT) AS total_score, count(*) AS n_answers FROM a JOIN q ON a.ParentId = q.Id GROUP BY ALL)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id) AS INTEGER) AS rank, user_id, total_score, n_answers FROM t QUALIFY rank <= 10
