-- uses: click_cf_recommendations, held_out_pairs, best_sellers
WITH members AS (
    SELECT uid, method,
        [CASE WHEN count(*) <= 5 THEN 'light' WHEN count(*) <= 100 THEN 'medium' ELSE 'heavy' END, method] AS model
    FROM (FROM click_ingest SEMI JOIN click_cf_recommendations USING (uid)), (VALUES ('cf'), ('popular')) AS m (method)
    GROUP BY uid, method
), judged AS (
    SELECT model, uid, gid FROM members JOIN click_cf_recommendations USING (uid) WHERE method = 'cf'
    UNION ALL
    SELECT model, uid, gid FROM members, best_sellers WHERE method = 'popular' AND place <= 10
),
models AS (SELECT DISTINCT model FROM members),
tests AS (FROM members JOIN held_out_pairs USING (uid)),
-- include: list_quality
SELECT model[1] AS band, model[2] AS method, * EXCLUDE (model) FROM quality WHERE users > 0
