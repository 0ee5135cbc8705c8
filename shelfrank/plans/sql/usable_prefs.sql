SELECT * FROM user_prefs WHERE uid IS NOT NULL AND gid IS NOT NULL AND isfinite(score)
