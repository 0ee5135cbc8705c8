-- uses: legal_clicks
WITH starts AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) > INTERVAL 30 MINUTE AS is_new
    FROM legal_clicks
    WHERE event_time IS NOT NULL
), visits AS (
    SELECT *, count(*) OVER (PARTITION BY gid) AS total
    FROM (
        SELECT DISTINCT uid, gid, count(*) FILTER (is_new) OVER (PARTITION BY uid ORDER BY event_time) AS visit
        FROM starts
    )
)
SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS sessions, count(*) / sqrt(a.total * b.total) AS cosine
FROM visits AS a JOIN visits AS b USING (uid, visit)
WHERE a.gid < b.gid
GROUP BY a.gid, b.gid, a.total, b.total
HAVING round(cosine, 9) >= 0.1
