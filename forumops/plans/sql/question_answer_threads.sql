WITH p AS (SELECT DISTINCT * FROM posts), c AS (SELECT DISTINCT * FROM comments),
q AS (SELECT * FROM p WHERE PostTypeId = 1), a AS (SELECT * FROM p WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
qc AS (SELECT c.PostId AS k, list({'Id': c.Id, 'PostId': c.PostId, 'Score': c.Score, 'Text': c.Text, 'CreationDate': c.CreationDate, 'UserId': c.UserId, 'UserDisplayName': c.UserDisplayName} ORDER BY c.Id) AS l FROM c GROUP BY 1),
qa AS (SELECT a.ParentId AS k, list({'Id': a.Id, 'PostTypeId': a.PostTypeId, 'ParentId': a.ParentId, 'CreationDate': a.CreationDate, 'Score': a.Score, 'Body': a.Body, 'OwnerUserId': a.OwnerUserId} ORDER BY a.Id) AS l FROM a GROUP BY 1),
ac AS (SELECT a.ParentId AS k, list({'Id': c.Id, 'PostId': c.PostId, 'Score': c.Score, 'Text': c.Text, 'CreationDate': c.CreationDate, 'UserId': c.UserId, 'UserDisplayName': c.UserDisplayName} ORDER BY c.Id) AS l FROM c JOIN a ON c.PostId = a.Id GROUP BY 1)
SELECT q.*, coalesce(qc.l, []) AS comments, coalesce(qa.l, []) AS answers, coalesce(ac.l, []) AS answer_comments
FROM q LEFT JOIN qc ON qc.k = q.Id LEFT JOIN qa ON qa.k = q.Id LEFT JOIN ac ON ac.k = q.Id
