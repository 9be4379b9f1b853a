SELECT CAST(row_number() OVER (ORDER BY Reputation DESC, Id) AS INTEGER) AS rank, Id, Reputation, CreationDate, DisplayName, LastAccessDate, Location, Views FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1) WHERE Reputation IS NOT NULL ORDER BY Reputation DESC, Id LIMIT 10
