SELECT OwnerUserId, count(*) AS n_posts FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1
