SELECT a.* FROM posts a WHERE a.PostTypeId = 2 AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.Id = a.ParentId)
