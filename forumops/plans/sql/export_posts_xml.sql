SELECT '<row' || CASE WHEN p.Id IS NOT NULL THEN ' Id="' || CAST(p.Id AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.PostTypeId IS NOT NULL THEN ' PostTypeId="' || CAST(p.PostTypeId AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.ParentId IS NOT NULL THEN ' ParentId="' || CAST(p.ParentId AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.AcceptedAnswerId IS NOT NULL THEN ' AcceptedAnswerId="' || CAST(p.AcceptedAnswerId AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.CreationDate IS NOT NULL THEN ' CreationDate="' || strftime(p.CreationDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN p.Score IS NOT NULL THEN ' Score="' || CAST(p.Score AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.ViewCount IS NOT NULL THEN ' ViewCount="' || CAST(p.ViewCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.Body IS NOT NULL THEN ' Body="' || replace(replace(replace(replace(replace(replace(replace(p.Body, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN p.OwnerUserId IS NOT NULL THEN ' OwnerUserId="' || CAST(p.OwnerUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.OwnerDisplayName IS NOT NULL THEN ' OwnerDisplayName="' || replace(replace(replace(replace(replace(replace(replace(p.OwnerDisplayName, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN p.LastEditorUserId IS NOT NULL THEN ' LastEditorUserId="' || CAST(p.LastEditorUserId AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.LastActivityDate IS NOT NULL THEN ' LastActivityDate="' || strftime(p.LastActivityDate, '%Y-%m-%dT%H:%M:%S.%g') || '"' ELSE '' END || CASE WHEN p.Title IS NOT NULL THEN ' Title="' || replace(replace(replace(replace(replace(replace(replace(p.Title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN p.Tags IS NOT NULL THEN ' Tags="' || replace(replace(replace(replace(replace(replace(replace(p.Tags, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), chr(13), '&#xD;'), chr(10), '&#xA;'), chr(9), '&#x9;') || '"' ELSE '' END || CASE WHEN p.AnswerCount IS NOT NULL THEN ' AnswerCount="' || CAST(p.AnswerCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.CommentCount IS NOT NULL THEN ' CommentCount="' || CAST(p.CommentCount AS VARCHAR) || '"' ELSE '' END || CASE WHEN p.FavoriteCount IS NOT NULL THEN ' FavoriteCount="' || CAST(p.FavoriteCount AS VARCHAR) || '"' ELSE '' END || ' />' AS line FROM posts p
