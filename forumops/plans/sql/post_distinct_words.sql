SELECT DISTINCT Id, unnest(list_distinct(list_filter(string_split_regex(Body, '[ \t\n\x0B\f\r]+'), lambda w: w <> ''))) AS word FROM posts
