-- Fragment: collaborative filtering on the weighted interactions.
-- uses: usable_prefs
interactions AS (SELECT 0 AS model, uid, gid, score FROM usable_prefs),
-- include: default_setting
-- include: collaborative_rules
