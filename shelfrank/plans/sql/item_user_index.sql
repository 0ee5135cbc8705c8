-- uses: legal_prefs
SELECT gid, ((place - 1) // 1000 + 1)::INTEGER AS page, list(uid ORDER BY place) AS uids,
    list(score ORDER BY place) AS scores
FROM (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY uid, score) AS place FROM legal_prefs)
GROUP BY gid, page
