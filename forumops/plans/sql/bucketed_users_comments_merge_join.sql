SELECT u.Id AS user_Id, u.Reputation AS user_Reputation, u.CreationDate AS user_CreationDate, u.DisplayName AS user_DisplayName, u.LastAccessDate AS user_LastAccessDate, u.Location AS user_Location, u.Views AS user_Views, c.Id AS comment_Id, c.PostId AS comment_PostId, c.Score AS comment_Score, c.Text AS comment_Text, c.CreationDate AS comment_CreationDate, c.UserId AS comment_UserId, c.UserDisplayName AS comment_UserDisplayName FROM users u JOIN comments c ON u.Id = c.UserId
