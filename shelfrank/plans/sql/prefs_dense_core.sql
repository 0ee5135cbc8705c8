-- uses: legal_prefs
WITH RECURSIVE sweeps AS (
    SELECT DISTINCT uid, gid, false AS settled FROM legal_prefs WHERE score > 0
    UNION ALL
    SELECT uid, gid, bool_and(stays) OVER ()
    FROM (
        SELECT uid, gid, count(*) OVER (PARTITION BY uid) >= 5 AND count(*) OVER (PARTITION BY gid) >= 5 AS stays
        FROM sweeps
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT uid, gid FROM sweeps WHERE settled
