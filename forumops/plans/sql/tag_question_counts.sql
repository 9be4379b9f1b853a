SELECT tag, count(DISTINCT Id) AS n_questions, count(DISTINCT OwnerUserId) AS n_owners FROM (SELECT Id, OwnerUserId, unnest(list_transform(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1), lambda t: lower(t))) AS tag FROM posts WHERE PostTypeId = 1) GROUP BY tag
