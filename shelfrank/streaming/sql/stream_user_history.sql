-- uses: user_activity, user_history_split
SELECT uid, positive_rows, status = 'legal' AS legal, coalesce(goods, []) AS used
FROM user_activity
LEFT JOIN (SELECT uid, list(gid ORDER BY gid) AS goods FROM user_history_split WHERE used GROUP BY uid) USING (uid)
WHERE positive_rows > 0
