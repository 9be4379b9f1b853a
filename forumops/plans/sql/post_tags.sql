SELECT Id, unnest(list_transform(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1), lambda t: lower(t))) AS tag FROM posts
