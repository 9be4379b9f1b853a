SELECT CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END AS user_key, min(CreationDate) AS first_date, max(CreationDate) AS last_date, count(*) AS n_comments FROM (SELECT DISTINCT * FROM comments) WHERE (CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END) IS NOT NULL GROUP BY 1
