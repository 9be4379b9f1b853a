SELECT PostId, Score, Text, CAST(CreationDate AS DATE) AS CreationDate, UserDisplayName FROM comments WHERE CreationDate IS NOT NULL
