-- uses: usable_prefs, user_activity
SELECT gid, count(*) AS visits, count(*) FILTER (status = 'legal') AS legal_rows,
    coalesce(sum(score * score) FILTER (status = 'legal'), 0) AS norm
FROM usable_prefs
JOIN user_activity USING (uid)
GROUP BY gid
