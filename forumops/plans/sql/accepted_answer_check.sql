WITH p AS (SELECT DISTINCT Id, PostTypeId, ParentId, AcceptedAnswerId FROM posts)
SELECT q.Id, q.AcceptedAnswerId,
  CASE WHEN a.Id IS NULL THEN 'missing' ELSE 'not an answer of this question' END AS problem
FROM p q LEFT JOIN p a ON a.Id = q.AcceptedAnswerId
WHERE q.PostTypeId = 1 AND q.AcceptedAnswerId IS NOT NULL
  AND (a.Id IS NULL OR NOT (a.PostTypeId = 2 AND a.ParentId = q.Id) OR a.PostTypeId IS NULL OR a.ParentId IS NULL)
