-- uses: click_scan_capped
WITH interactions AS (SELECT 0 AS model, uid, gid, score FROM click_scan_capped),
-- include: default_setting
-- include: collaborative_rules
, seeds AS (SELECT uid, gid FROM picks),
-- include: seed_lists
SELECT *, NULL::VARCHAR AS kept_text FROM lists
UNION ALL
SELECT uid, 0, NULL, NULL, recommendations FROM recommend_store ANTI JOIN lists USING (uid)
