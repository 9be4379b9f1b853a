SELECT LastEditorUserId, count(*) AS n_posts, max(LastActivityDate) AS last_activity
FROM (SELECT DISTINCT Id, LastEditorUserId, LastActivityDate FROM posts) WHERE LastEditorUserId IS NOT NULL GROUP BY 1
