WITH f AS (SELECT DISTINCT Id, PostId, CreationDate, UserId, UserDisplayName, Text FROM comment_feed),
u AS (SELECT Id AS uid, DisplayName FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1),
n AS (SELECT Id, PostId, CreationDate, UserId, regexp_replace(regexp_replace(lower(CASE WHEN uid IS NULL THEN UserDisplayName ELSE DisplayName END), '[ \t\r\n]', '', 'g'), '[,.:;!?]+$', '') AS name FROM f LEFT JOIN u ON UserId = uid),
m AS (SELECT DISTINCT Id, PostId, CreationDate, regexp_replace(lower(unnest(regexp_extract_all(Text, '(?:^|[ \t\r\n])@([^ \t\r\n]+)', 1))), '[,.:;!?]+$', '') AS mention FROM f)
SELECT m.Id, m.PostId, mention, arg_max(n.Id, (n.CreationDate, n.Id)) AS reply_to_id, arg_max({'u': n.UserId}, (n.CreationDate, n.Id)).u AS reply_to_user
FROM m LEFT JOIN n ON m.PostId = n.PostId AND mention = n.name AND (n.CreationDate, n.Id) < (m.CreationDate, m.Id)
WHERE mention <> '' GROUP BY m.Id, m.PostId, mention
