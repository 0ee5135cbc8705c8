-- uses: legal_clicks, click_cf_recommendations
WITH seeds AS (SELECT DISTINCT uid, gid FROM legal_clicks ANTI JOIN click_cf_recommendations USING (uid)),
-- include: seed_lists
SELECT * FROM lists
