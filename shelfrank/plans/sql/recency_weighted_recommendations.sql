-- uses: click_ingest
WITH interactions AS (
    SELECT 0 AS model, uid, gid, sum(pow(0.5, age / 7)) AS score
    FROM (SELECT *, (max(epoch_us(event_time)) OVER () - epoch_us(event_time)) / 86400e6 AS age FROM click_ingest)
    WHERE event_time IS NOT NULL
    GROUP BY uid, gid
),
-- include: default_setting
-- include: collaborative_rules
SELECT uid, rank, gid, score FROM picks
