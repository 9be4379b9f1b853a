SELECT DISTINCT CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END AS user_key FROM comments WHERE (CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END) IS NOT NULL
