WITH q AS (SELECT DISTINCT Id, AnswerCount FROM posts WHERE PostTypeId = 1),
a AS (SELECT ParentId, count(DISTINCT Id) AS actual FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY 1)
SELECT q.Id, coalesce(q.AnswerCount, 0) AS stored, coalesce(a.actual, 0) AS actual FROM q LEFT JOIN a ON a.ParentId = q.Id
WHERE coalesce(q.AnswerCount, 0) <> coalesce(a.actual, 0)
