SELECT u.Id AS user_Id, u.Reputation AS user_Reputation, u.CreationDate AS user_CreationDate, u.DisplayName AS user_DisplayName, u.LastAccessDate AS user_LastAccessDate, u.Location AS user_Location, u.Views AS user_Views, c.Id AS comment_Id, c.PostId AS comment_PostId, c.Score AS comment_Score, c.Text AS comment_Text, c.CreationDate AS comment_CreationDate, c.UserId AS comment_UserId, c.UserDisplayName AS comment_UserDisplayName FROM users u JOIN comments c ON u.Id = c.UserId
UNION ALL
SELECT u.Id AS user_Id, u.Reputation AS user_Reputation, u.CreationDate AS user_CreationDate, u.DisplayName AS user_DisplayName, u.LastAccessDate AS user_LastAccessDate, u.Location AS user_Location, u.Views AS user_Views, CAST(NULL AS BIGINT) AS comment_Id, CAST(NULL AS BIGINT) AS comment_PostId, CAST(NULL AS INTEGER) AS comment_Score, CAST(NULL AS VARCHAR) AS comment_Text, CAST(NULL AS TIMESTAMP) AS comment_CreationDate, CAST(NULL AS BIGINT) AS comment_UserId, CAST(NULL AS VARCHAR) AS comment_UserDisplayName FROM users u WHERE u.Id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.UserId = u.Id)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS user_Id, CAST(NULL AS INTEGER) AS user_Reputation, CAST(NULL AS TIMESTAMP) AS user_CreationDate, CAST(NULL AS VARCHAR) AS user_DisplayName, CAST(NULL AS TIMESTAMP) AS user_LastAccessDate, CAST(NULL AS VARCHAR) AS user_Location, CAST(NULL AS INTEGER) AS user_Views, c.Id AS comment_Id, c.PostId AS comment_PostId, c.Score AS comment_Score, c.Text AS comment_Text, c.CreationDate AS comment_CreationDate, c.UserId AS comment_UserId, c.UserDisplayName AS comment_UserDisplayName FROM comments c WHERE c.UserId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.Id = c.UserId)
