SELECT Id, CreationDate, CAST(hour(CreationDate) AS INTEGER) AS hour, CAST(year(CreationDate) AS INTEGER) AS year, CAST(CreationDate AS DATE) AS day FROM comments WHERE CreationDate IS NOT NULL
