SELECT * FROM users WHERE LastAccessDate IS NOT NULL ORDER BY LastAccessDate, Id
