SELECT * FROM comments WHERE regexp_full_match(Text, '[a-z]+( [a-z]+)*')
