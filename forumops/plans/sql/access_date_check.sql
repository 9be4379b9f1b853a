WITH cu AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1),
act AS (SELECT u, max(CreationDate) AS last_activity FROM (
  SELECT OwnerUserId AS u, CreationDate FROM posts UNION ALL SELECT UserId AS u, CreationDate FROM comments) WHERE u IS NOT NULL GROUP BY 1)
SELECT cu.Id, cu.LastAccessDate, act.last_activity FROM cu JOIN act ON act.u = cu.Id WHERE cu.LastAccessDate < act.last_activity
