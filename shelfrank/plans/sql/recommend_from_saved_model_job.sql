-- uses: click_ingest
WITH dated AS (
    SELECT *, coalesce(event_time::DATE = max(event_time::DATE) OVER (), false) AS is_latest FROM click_ingest
), interactions AS (
    SELECT 0 AS model, uid, gid, score FROM dated WHERE NOT is_latest
),
-- include: default_setting
-- include: collaborative_rules
, visits AS (
    SELECT uid, gid, row_number() OVER (PARTITION BY uid ORDER BY gid) AS place
    FROM dated
    QUALIFY bool_or(is_latest) OVER (PARTITION BY uid) AND count(*) OVER (PARTITION BY uid) <= 1000
), known AS (
    SELECT uid, gid FROM visits SEMI JOIN neighbours USING (gid) GROUP BY ALL HAVING max(place) <= 100
), offers AS (
    SELECT uid, gid, 1::DOUBLE AS amount FROM known
    UNION ALL
    SELECT * FROM (SELECT uid, other AS gid, similarity FROM known JOIN neighbours USING (gid))
    ANTI JOIN (FROM visits WHERE place <= 100) USING (uid, gid)
), seeds AS (
    SELECT uid, gid FROM (SELECT uid, gid, sum(amount) AS total FROM offers GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY round(total, 6) DESC, gid) <= 10
),
-- include: seed_lists
SELECT * FROM lists
