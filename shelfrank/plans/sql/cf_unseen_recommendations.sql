WITH
-- include: preference_rules
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(score, 6) DESC, gid)::INTEGER AS rank, gid, score
FROM totals
ANTI JOIN usable_prefs USING (uid, gid)
QUALIFY rank <= 10
