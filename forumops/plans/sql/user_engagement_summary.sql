WITH cu AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1),
p AS (SELECT OwnerUserId AS k, count(DISTINCT Id) AS n_posts, count(DISTINCT CASE WHEN PostTypeId = 1 THEN Id END) AS n_questions,
  count(DISTINCT CASE WHEN PostTypeId = 2 THEN Id END) AS n_answers FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1),
c AS (SELECT UserId AS k, count(DISTINCT Id) AS n_comments, min(CreationDate) AS first_comment, max(CreationDate) AS last_comment FROM comments WHERE UserId IS NOT NULL GROUP BY 1)
SELECT cu.Id, cu.DisplayName, cu.Reputation, coalesce(p.n_posts, 0) AS n_posts, coalesce(p.n_questions, 0) AS n_questions,
  coalesce(p.n_answers, 0) AS n_answers, coalesce(c.n_comments, 0) AS n_comments, c.first_comment, c.last_comment
FROM cu LEFT JOIN p ON p.k = cu.Id LEFT JOIN c ON c.k = cu.Id
