WITH a AS (SELECT DISTINCT u, CAST(date_trunc('month', t) AS DATE) AS m FROM (SELECT OwnerUserId AS u, CreationDate AS t FROM posts UNION ALL SELECT UserId, CreationDate FROM comments) WHERE u IS NOT NULL AND t IS NOT NULL),
c AS (SELECT u, min(m) AS cohort FROM a GROUP BY u),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
g AS (SELECT cohort, n, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM a)) + 1)) AS INTEGER) AS k FROM s),
r AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(*) AS n FROM a JOIN c USING (u) GROUP BY ALL)
SELECT g.cohort AS cohort_month, g.k AS months_later, g.n AS cohort_size, coalesce(r.n, 0) AS n_active, coalesce(r.n, 0) / g.n AS retention
FROM g LEFT JOIN r ON g.cohort = r.cohort AND g.k = r.k
