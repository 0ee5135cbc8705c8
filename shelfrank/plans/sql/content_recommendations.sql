-- uses: click_cf_recommendations
WITH seeds AS (SELECT uid, gid FROM click_cf_recommendations),
-- include: seed_lists
SELECT * FROM lists
