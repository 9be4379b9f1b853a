WITH cu AS (SELECT * FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1) WHERE Reputation IS NOT NULL),
one AS (SELECT * FROM cu QUALIFY row_number() OVER (PARTITION BY Reputation ORDER BY Id) = 1)
SELECT CAST(row_number() OVER (ORDER BY Reputation DESC) AS INTEGER) AS rank, Id, Reputation, CreationDate, DisplayName, LastAccessDate, Location, Views FROM one ORDER BY Reputation DESC LIMIT 10
