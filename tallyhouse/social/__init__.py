"""Photo sharing: accounts, likes, hashtags, the follow graph and their validation rules."""
