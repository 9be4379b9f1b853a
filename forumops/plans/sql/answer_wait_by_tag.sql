WITH q AS (SELECT DISTINCT Id, CreationDate, Tags FROM posts WHERE PostTypeId = 1),
f AS (SELECT ParentId, min(CreationDate) AS first FROM posts WHERE PostTypeId = 2 GROUP BY 1),
w AS (SELECT Id, Tags, greatest(0, epoch_ms(coalesce(first, (SELECT max(CreationDate) FROM posts))) - epoch_ms(CreationDate)) AS wait, first IS NOT NULL AS answered FROM q LEFT JOIN f ON q.Id = f.ParentId),
t AS (SELECT DISTINCT Id, wait, answered, lower(unnest(regexp_extract_all(Tags, '<([^<>]*)>', 1))) AS tag FROM w),
g AS (SELECT tag, wait, count(*) AS n, count(*) FILTER (answered) AS a FROM t GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY tag ORDER BY wait DESC) AS waiting FROM g),
u AS (SELECT *, product(1 - a / waiting) OVER (PARTITION BY tag ORDER BY wait) AS still_open FROM r)
SELECT tag, CAST(sum(n) AS BIGINT) AS n_questions, CAST(sum(a) AS BIGINT) AS n_answered,
  1 - coalesce(min(still_open) FILTER (wait <= 86400000), 1) AS answered_in_day,
  1 - coalesce(min(still_open) FILTER (wait <= 604800000), 1) AS answered_in_week,
  min(wait) FILTER (still_open <= 0.5 + 1e-9) / 1000 AS median_wait_seconds
FROM u GROUP BY tag
