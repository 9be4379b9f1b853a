SELECT c.Id, c.PostId, c.Score, c.Text, c.CreationDate, c.UserId, c.UserDisplayName, u.Id AS user_Id, u.Reputation AS user_Reputation, u.CreationDate AS user_CreationDate, u.DisplayName AS user_DisplayName, u.LastAccessDate AS user_LastAccessDate, u.Location AS user_Location, u.Views AS user_Views FROM comments c LEFT JOIN (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastAccessDate DESC NULLS LAST) = 1) u ON u.Id = c.UserId WHERE c.UserId IS NOT NULL
