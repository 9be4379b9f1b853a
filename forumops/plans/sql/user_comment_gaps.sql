WITH k AS (SELECT CASE WHEN UserId IS NOT NULL THEN CAST(UserId AS VARCHAR) WHEN UserDisplayName IS NOT NULL AND UserDisplayName <> '' THEN UserDisplayName END AS user_key, CreationDate FROM comments),
g AS (SELECT user_key, epoch_us(CreationDate) - epoch_us(lag(CreationDate) OVER (PARTITION BY user_key ORDER BY CreationDate)) AS gap
      FROM k WHERE user_key IS NOT NULL AND CreationDate IS NOT NULL)
SELECT user_key, count(*) AS n_comments, max(gap) / 1000000.0 AS longest_gap_seconds FROM g GROUP BY user_key
