WITH counts AS (SELECT OwnerUserId AS user_id, count(*) AS num_posts FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1),
totals AS (SELECT sum(num_posts) AS total, count(*) AS owners FROM counts),
cu AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1),
binned AS (SELECT c.user_id, cu.Reputation AS reputation, c.num_posts,
  CASE WHEN c.num_posts * t.owners >= t.total THEN 'aboveAverage' ELSE 'belowAverage' END AS bin
  FROM counts c CROSS JOIN totals t LEFT JOIN cu ON cu.Id = c.user_id)
SELECT bin, avg(CAST(reputation AS DOUBLE)) AS mean_reputation FROM binned WHERE reputation IS NOT NULL GROUP BY bin
