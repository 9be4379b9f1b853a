WITH p AS (SELECT DISTINCT Id, PostTypeId, ParentId, Score FROM posts),
a AS (SELECT * FROM p WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
lead AS (SELECT ParentId, Id, Score FROM a QUALIFY row_number() OVER (PARTITION BY ParentId ORDER BY Score DESC NULLS LAST, Id) = 1),
n AS (SELECT ParentId, count(*) AS n_answers FROM a GROUP BY 1)
SELECT l.ParentId AS Id, l.Id AS top_answer_id, l.Score AS top_score, n.n_answers
FROM lead l JOIN n ON n.ParentId = l.ParentId JOIN (SELECT Id FROM p WHERE PostTypeId = 1) q ON q.Id = l.ParentId
