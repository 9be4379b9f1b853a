SELECT CASE WHEN Location IS NULL OR Location = '' THEN 'Null or Empty' ELSE coalesce(list_filter(string_split_regex(Location, '[ \t\n\x0B\f\r]'), lambda p: list_contains(['AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY'], p))[1], 'Unknown') END AS state, count(*) AS n_users, avg(CAST(Reputation AS DOUBLE)) AS mean_reputation FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1) GROUP BY 1
