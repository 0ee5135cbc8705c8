-- uses: usable_prefs
WITH interactions AS (SELECT 0 AS model, uid, gid, sum(score) AS score FROM usable_prefs GROUP BY uid, gid),
-- include: default_setting
-- include: collaborative_rules
SELECT gid, rank, other, cosine, similarity FROM neighbours
