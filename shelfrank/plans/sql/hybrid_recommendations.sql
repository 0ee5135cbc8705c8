-- uses: click_cf_recommendations, title_cosines
WITH seeds AS (
    SELECT uid, gid, score / max(score) OVER (PARTITION BY uid) AS weight
    FROM click_cf_recommendations
    SEMI JOIN goods_info ON gid = goods_id
), best AS (
    SELECT uid, channel_gid, max(weight * score) AS value,
        min({'cost': 0 - round(weight * score, 9), 'gid': gid}).gid AS seed_gid
    FROM seeds JOIN title_cosines USING (gid)
    GROUP BY uid, channel_gid
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(value, 9) DESC, channel_gid)::INTEGER AS rank,
    channel_gid AS gid, value AS score, seed_gid
FROM best
QUALIFY rank <= 30
