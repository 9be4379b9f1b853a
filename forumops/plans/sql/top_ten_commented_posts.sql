WITH d AS (SELECT PostId, count(DISTINCT Id) AS actual FROM comments WHERE PostId IS NOT NULL GROUP BY 1), top AS (SELECT PostId, actual AS n_comments FROM d ORDER BY actual DESC, PostId LIMIT 10),
k AS (SELECT DISTINCT Id, PostTypeId FROM posts)
SELECT CAST(row_number() OVER (ORDER BY t.n_comments DESC, t.PostId) AS INTEGER) AS rank, t.PostId, t.n_comments, k.PostTypeId AS PostType
FROM top t LEFT JOIN k ON k.Id = t.PostId
