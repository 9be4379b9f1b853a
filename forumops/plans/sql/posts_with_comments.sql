WITH p AS (SELECT DISTINCT * FROM posts), c AS (SELECT DISTINCT * FROM comments),
g AS (SELECT c.PostId, list({'Id': c.Id, 'PostId': c.PostId, 'Score': c.Score, 'Text': c.Text, 'CreationDate': c.CreationDate, 'UserId': c.UserId, 'UserDisplayName': c.UserDisplayName} ORDER BY c.Id) AS comments FROM c GROUP BY c.PostId)
SELECT p.*, coalesce(g.comments, []) AS comments FROM p LEFT JOIN g ON g.PostId = p.Id
