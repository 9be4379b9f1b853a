SELECT Id, url FROM (SELECT Id, unnest(regexp_extract_all(Body, '<a href="([^"]+)"', 1)) AS url FROM posts) WHERE contains(url, 'wikipedia.')
