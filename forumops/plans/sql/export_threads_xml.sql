WITH p AS (SELECT DISTINCT * FROM posts), c AS (SELECT DISTINCT * FROM comments WHERE PostId IS NOT NULL),
cx AS (SELECT c.PostId AS k, string_agg('<comment' || CASE WHEN c.Id IS NOT NULL THEN ' Id="' || CAST(c.Id AS VARCHAR) || '"' ELSE '' END || CASE WHEN c.PostId IS NOT NULL THEN ' PostId="' || CAST(c.PostId AS VARCHAR) || '"' ELSE '' END || CASE WHEN c.Score IS NOT NULL THEN ' Score="' || CAST(c.Score AS VARCHAR) || '"' ELSE '' END || CASE WHEN c.Text IS NOT NULL THEN ' Text="' || replace(replace(replace(replace(replace(replace(replace(c.Text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN c.CreationDate IS NOT NULL THEN ' CreationDate="' || strftime(c.CreationDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN c.UserId IS NOT NULL THEN ' UserId="' || CAST(c.UserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN c.UserDisplayName IS NOT NULL THEN ' UserDisplayName="' || replace(replace(replace(replace(replace(replace(replace(c.UserDisplayName, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || '/>', '' ORDER BY c.Id) AS s FROM c GROUP BY 1),
ax AS (SELECT a.ParentId AS k, string_agg('<post' || CASE WHEN a.Id IS NOT NULL THEN ' Id="' || CAST(a.Id AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.PostTypeId IS NOT NULL THEN ' PostTypeId="' || CAST(a.PostTypeId AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.ParentId IS NOT NULL THEN ' ParentId="' || CAST(a.ParentId AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.AcceptedAnswerId IS NOT NULL THEN ' AcceptedAnswerId="' || CAST(a.AcceptedAnswerId AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.CreationDate IS NOT NULL THEN ' CreationDate="' || strftime(a.CreationDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN a.Score IS NOT NULL THEN ' Score="' || CAST(a.Score AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.ViewCount IS NOT NULL THEN ' ViewCount="' || CAST(a.ViewCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.Body IS NOT NULL THEN ' Body="' || replace(replace(replace(replace(replace(replace(replace(a.Body, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN a.OwnerUserId IS NOT NULL THEN ' OwnerUserId="' || CAST(a.OwnerUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.OwnerDisplayName IS NOT NULL THEN ' OwnerDisplayName="' || replace(replace(replace(replace(replace(replace(replace(a.OwnerDisplayName, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN a.LastEditorUserId IS NOT NULL THEN ' LastEditorUserId="' || CAST(a.LastEditorUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.LastActivityDate IS NOT NULL THEN ' LastActivityDate="' || strftime(a.LastActivityDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN a.Title IS NOT NULL THEN ' Title="' || replace(replace(replace(replace(replace(replace(replace(a.Title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN a.Tags IS NOT NULL THEN ' Tags="' || replace(replace(replace(replace(replace(replace(replace(a.Tags, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN a.AnswerCount IS NOT NULL THEN ' AnswerCount="' || CAST(a.AnswerCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.CommentCount IS NOT NULL THEN ' CommentCount="' || CAST(a.CommentCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN a.FavoriteCount IS NOT NULL THEN ' FavoriteCount="' || CAST(a.FavoriteCount AS VARCHAR) || '"' ELSE '' END || '>' || coalesce(cx.s, '') || '</post>', '' ORDER BY a.Id) AS s
  FROM p a LEFT JOIN cx ON cx.k = a.Id WHERE a.PostTypeId = 2 AND a.ParentId IS NOT NULL GROUP BY 1)
SELECT '<post' || CASE WHEN q.Id IS NOT NULL THEN ' Id="' || CAST(q.Id AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.PostTypeId IS NOT NULL THEN ' PostTypeId="' || CAST(q.PostTypeId AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.ParentId IS NOT NULL THEN ' ParentId="' || CAST(q.ParentId AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.AcceptedAnswerId IS NOT NULL THEN ' AcceptedAnswerId="' || CAST(q.AcceptedAnswerId AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.CreationDate IS NOT NULL THEN ' CreationDate="' || strftime(q.CreationDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN q.Score IS NOT NULL THEN ' Score="' || CAST(q.Score AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.ViewCount IS NOT NULL THEN ' ViewCount="' || CAST(q.ViewCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.Body IS NOT NULL THEN ' Body="' || replace(replace(replace(replace(replace(replace(replace(q.Body, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN q.OwnerUserId IS NOT NULL THEN ' OwnerUserId="' || CAST(q.OwnerUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.OwnerDisplayName IS NOT NULL THEN ' OwnerDisplayName="' || replace(replace(replace(replace(replace(replace(replace(q.OwnerDisplayName, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN q.LastEditorUserId IS NOT NULL THEN ' LastEditorUserId="' || CAST(q.LastEditorUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.LastActivityDate IS NOT NULL THEN ' LastActivityDate="' || strftime(q.LastActivityDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN q.Title IS NOT NULL THEN ' Title="' || replace(replace(replace(replace(replace(replace(replace(q.Title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN q.Tags IS NOT NULL THEN ' Tags="' || replace(replace(replace(replace(replace(replace(replace(q.Tags, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN q.AnswerCount IS NOT NULL THEN ' AnswerCount="' || CAST(q.AnswerCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.CommentCount IS NOT NULL THEN ' CommentCount="' || CAST(q.CommentCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN q.FavoriteCount IS NOT NULL THEN ' FavoriteCount="' || CAST(q.FavoriteCount AS VARCHAR) || '"' ELSE '' END || '>' || coalesce(cx.s, '') || coalesce(ax.s, '') || '</post>' AS line
FROM p q LEFT JOIN cx ON cx.k = q.Id LEFT JOIN ax ON ax.k = q.Id WHERE q.PostTypeId = 1
