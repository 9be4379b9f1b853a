WITH q AS (SELECT DISTINCT Id, CreationDate FROM posts WHERE PostTypeId = 1),
a AS (SELECT ParentId, Id, CreationDate FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ParentId ORDER BY CreationDate, Id) = 1)
SELECT q.Id, a.Id AS first_answer_id, (epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 1000000.0 AS delay_seconds FROM q JOIN a ON a.ParentId = q.Id
