WITH counts AS (SELECT OwnerUserId AS user_id, count(*) AS num_posts FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1)
SELECT c.user_id, cu.Reputation AS reputation, c.num_posts, CASE WHEN cu.Reputation < 5000 THEN 'belowAverageReputation' ELSE 'aboveAverageReputation' END AS bin
FROM counts c JOIN (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1) cu ON cu.Id = c.user_id WHERE cu.Reputation IS NOT NULL
