WITH s AS (SELECT bin, split_part(line, chr(9), 1) AS k,
  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS rest FROM bin_lines),
f AS (SELECT bin, k, list_transform(string_split(rest, chr(9)), lambda x: [split_part(x, ':', 1), CASE WHEN strpos(x, ':') > 0 THEN substr(x, strpos(x, ':') + 1) END]) AS fields FROM s),
v AS (SELECT bin, trim(k, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS k,
  list_filter(fields, lambda p: p[1] = 'reputation')[1][2] AS rep, list_filter(fields, lambda p: p[1] = 'numOfPosts')[1][2] AS np FROM f),
parsed AS (SELECT CAST(k AS BIGINT) AS user_id,
  CASE WHEN regexp_full_match(trim(rep, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(rep, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS reputation,
  CASE WHEN regexp_full_match(trim(np, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(np, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS num_posts,
  bin FROM v WHERE regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL)
SELECT bin, avg(CAST(reputation AS DOUBLE)) AS mean_reputation FROM parsed WHERE reputation IS NOT NULL GROUP BY bin
