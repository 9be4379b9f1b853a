WITH p AS (SELECT DISTINCT Id, PostTypeId, ParentId, CreationDate, OwnerUserId, Title FROM posts),
q AS (SELECT Id, CreationDate, OwnerUserId, Title, CreationDate + INTERVAL 24 HOUR AS due_time FROM p WHERE PostTypeId = 1)
SELECT * FROM q WHERE due_time <= (SELECT max(CreationDate) FROM p)
  AND NOT EXISTS (SELECT 1 FROM p a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id AND a.CreationDate < q.due_time)
