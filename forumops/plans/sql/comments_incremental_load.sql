SELECT DISTINCT * FROM comments
