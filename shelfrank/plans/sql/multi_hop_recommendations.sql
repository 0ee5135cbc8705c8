-- uses: legal_prefs, cf_item_neighbours
WITH RECURSIVE moves AS (
    SELECT gid, other, similarity / sum(similarity) OVER (PARTITION BY gid) AS share
    FROM cf_item_neighbours
    WHERE rank <= 10
), masses AS (
    SELECT 0 AS step, uid, gid, 1 / count(*) OVER (PARTITION BY uid) AS mass
    FROM (SELECT DISTINCT uid, gid FROM legal_prefs SEMI JOIN moves USING (gid) WHERE score > 0)
    UNION ALL
    SELECT step + 1, uid, other, sum(mass * share) FROM masses JOIN moves USING (gid) WHERE step < 3 GROUP BY ALL
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, gid)::INTEGER AS rank, gid, score
FROM (SELECT uid, gid, sum(mass) AS score FROM masses ANTI JOIN legal_prefs USING (uid, gid) GROUP BY ALL)
QUALIFY rank <= 10
