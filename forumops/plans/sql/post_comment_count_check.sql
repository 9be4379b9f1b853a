WITH p AS (SELECT DISTINCT Id, CommentCount FROM posts)
SELECT p.Id, coalesce(p.CommentCount, 0) AS stored, coalesce(d.actual, 0) AS actual FROM p LEFT JOIN (SELECT PostId, count(DISTINCT Id) AS actual FROM comments WHERE PostId IS NOT NULL GROUP BY 1) d ON d.PostId = p.Id
WHERE coalesce(p.CommentCount, 0) <> coalesce(d.actual, 0)
