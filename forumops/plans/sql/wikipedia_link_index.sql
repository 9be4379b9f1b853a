SELECT url, string_agg(CAST(Id AS VARCHAR), ' ' ORDER BY Id) AS post_ids FROM (SELECT Id, unnest(regexp_extract_all(Body, '<a href="([^"]+)"', 1)) AS url FROM posts WHERE PostTypeId IS DISTINCT FROM 1) WHERE contains(url, 'wikipedia.') GROUP BY url
