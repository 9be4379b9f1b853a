SELECT *, CAST(year(LastAccessDate) AS INTEGER) AS access_year, CAST(((year(LastAccessDate) - 2010) % 4 + 4) % 4 AS INTEGER) AS shard FROM users WHERE LastAccessDate IS NOT NULL
