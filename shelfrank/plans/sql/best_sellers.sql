-- uses: click_ingest
SELECT gid, row_number() OVER (ORDER BY count(DISTINCT uid) DESC, gid) AS place
FROM click_ingest
GROUP BY gid
QUALIFY place <= 20
