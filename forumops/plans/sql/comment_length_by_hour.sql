SELECT CAST(hour(CreationDate) AS INTEGER) AS hour, count(*) AS n_comments, avg(length(Text)) AS mean_length FROM comments WHERE Text IS NOT NULL AND Text <> '' AND CreationDate IS NOT NULL GROUP BY 1
