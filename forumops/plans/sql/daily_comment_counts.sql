SELECT CAST(CreationDate AS DATE) AS day, count(DISTINCT Id) AS n_comments, count(DISTINCT CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END) AS n_users FROM comments WHERE CreationDate IS NOT NULL GROUP BY 1
