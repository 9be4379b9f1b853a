SELECT Id, CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END AS user_key, CASE WHEN (CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END) IS NULL THEN 'missing user' END AS reason FROM comments
