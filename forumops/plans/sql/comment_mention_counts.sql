SELECT name, count(*) AS n_mentions, count(DISTINCT Id) AS n_comments
FROM (SELECT Id, unnest(regexp_extract_all(Text, '(?:^|[^\w])@(\w+)', 1)) AS name FROM comments)
GROUP BY name
