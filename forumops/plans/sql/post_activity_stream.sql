SELECT PostId, count(*) AS n_comments, max(CreationDate) AS last_comment FROM (SELECT DISTINCT * FROM comments) GROUP BY 1
