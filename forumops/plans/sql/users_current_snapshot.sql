SELECT * FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1)
