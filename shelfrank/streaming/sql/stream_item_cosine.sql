-- uses: legal_clicks
WITH pairs AS (SELECT DISTINCT uid, gid, count(*) OVER (PARTITION BY gid) AS clicks FROM legal_clicks)
SELECT a.gid AS gid_a, b.gid AS gid_b, count(*) AS users, count(*) / sqrt(a.clicks * b.clicks) AS cosine
FROM pairs AS a JOIN pairs AS b ON a.uid = b.uid AND a.gid < b.gid
GROUP BY a.gid, b.gid, a.clicks, b.clicks
HAVING round(cosine, 9) >= 0.1
