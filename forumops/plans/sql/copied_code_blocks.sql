WITH b AS (SELECT DISTINCT Id, CreationDate, unnest(regexp_extract_all(Body, '(?s)<pre(?:\s[^>]*)?><code>(.*?)</code>', 1)) AS raw FROM posts),
c AS (SELECT DISTINCT Id, CreationDate, trim(regexp_replace(raw, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS code FROM b),
s AS (SELECT code, Id AS source_id FROM c WHERE code <> '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY CreationDate, Id) = 1)
SELECT code, c.Id AS post_id, source_id FROM c JOIN s USING (code) WHERE c.Id <> source_id
