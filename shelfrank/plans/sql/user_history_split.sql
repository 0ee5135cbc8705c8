-- uses: legal_prefs
SELECT uid, gid, min(place) <= 100 AS used, max(place) > 100 AS abandoned
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, gid) AS place FROM legal_prefs WHERE score > 0)
GROUP BY uid, gid
