-- uses: click_ingest
SELECT gid, date_trunc('hour', event_time) AS hour_start, count(*) AS clicks, count(DISTINCT uid) AS users
FROM click_ingest
WHERE event_time IS NOT NULL
GROUP BY ALL
