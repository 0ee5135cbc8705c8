-- uses: click_cf_recommendations, best_sellers
WITH offered AS (
    SELECT uid, gid, 'cf' AS origin, rank AS place FROM click_cf_recommendations
    UNION ALL
    SELECT uid, gid, 'popular', place
    FROM (FROM (SELECT DISTINCT uid FROM click_ingest), best_sellers)
    ANTI JOIN click_cf_recommendations USING (uid, gid)
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY origin, place)::INTEGER AS rank, gid, origin
FROM offered
QUALIFY rank <= 10
