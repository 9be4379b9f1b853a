SELECT c.* FROM comments c WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.Id = c.PostId)
