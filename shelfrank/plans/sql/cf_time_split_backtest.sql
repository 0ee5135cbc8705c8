-- uses: click_ingest
WITH models AS (
    SELECT model, (SELECT max(event_time) FROM click_ingest) - to_days(model) AS cut
    FROM (VALUES (7), (14), (21)) AS weeks (model)
), interactions AS (
    SELECT model, uid, gid, score FROM click_ingest JOIN models ON event_time <= cut
), tests AS (
    SELECT DISTINCT model, uid, gid
    FROM click_ingest JOIN models ON event_time > cut AND event_time <= cut + INTERVAL 7 DAY
),
-- include: default_setting
-- include: collaborative_rules
, judged AS (FROM picks),
-- include: list_quality
SELECT * RENAME (model AS days_back) FROM quality
