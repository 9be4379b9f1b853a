SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_posts, count(*) AS owners, CAST(sum(n) AS DOUBLE) / count(*) AS mean_posts FROM (SELECT OwnerUserId, count(*) AS n FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1)
