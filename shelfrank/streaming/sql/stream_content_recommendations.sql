-- uses: click_ingest
WITH seeds AS (SELECT DISTINCT uid, gid FROM click_ingest),
-- include: seed_lists
SELECT * FROM lists
