WITH a AS (SELECT u, t, p FROM (SELECT DISTINCT Id, OwnerUserId AS u, CreationDate AS t, 1 AS p, 0 AS f FROM posts
    UNION ALL SELECT DISTINCT Id, UserId, CreationDate, 0, 1 FROM comments
    UNION ALL SELECT DISTINCT Id, UserId, CreationDate, 0, 2 FROM comment_feed) WHERE u IS NOT NULL AND t IS NOT NULL),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY u ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s FROM a),
c AS (SELECT *, sum(s) OVER (PARTITION BY u ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM b)
SELECT u AS user_id, min(t) AS session_start, max(t) AS session_end, CAST(sum(p) AS BIGINT) AS n_posts, CAST(sum(1 - p) AS BIGINT) AS n_comments FROM c GROUP BY u, k
