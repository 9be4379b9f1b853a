SELECT CAST(hour(CreationDate) AS INTEGER) AS hour, CAST(median(length(Text)) AS DOUBLE) AS median_length, stddev_samp(length(Text)) AS stddev_length FROM comments WHERE Text IS NOT NULL AND Text <> '' AND CreationDate IS NOT NULL GROUP BY 1
