WITH t AS (SELECT *, list_transform(regexp_extract_all(coalesce(Tags, ''), '<([^<>]*)>', 1), lambda t: lower(t)) AS tg FROM posts),
b AS (SELECT *, list_filter([CASE WHEN list_contains(tg, 'hadoop') THEN 'hadoop-tag' END, CASE WHEN list_contains(tg, 'pig') THEN 'pig-tag' END,
  CASE WHEN list_contains(tg, 'hive') THEN 'hive-tag' END, CASE WHEN list_contains(tg, 'hbase') THEN 'hbase-tag' END,
  CASE WHEN contains(lower(Body), 'hadoop') THEN 'hadoop-post' END], lambda x: x IS NOT NULL) AS bins FROM t WHERE len(tg) > 0)
SELECT unnest(bins) AS bin, Id, PostTypeId, ParentId, AcceptedAnswerId, CreationDate, Score, ViewCount, Body, OwnerUserId, OwnerDisplayName, LastEditorUserId, LastActivityDate, Title, Tags, AnswerCount, CommentCount, FavoriteCount FROM b
