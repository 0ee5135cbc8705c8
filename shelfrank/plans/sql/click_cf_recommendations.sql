-- uses: click_ingest
WITH interactions AS (SELECT 0 AS model, uid, gid, score FROM click_ingest),
-- include: default_setting
-- include: collaborative_rules
SELECT uid, rank, gid, score FROM picks
