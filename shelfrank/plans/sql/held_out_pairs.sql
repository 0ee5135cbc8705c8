SELECT DISTINCT uid, gid FROM test_clicks WHERE uid IS NOT NULL AND gid IS NOT NULL
