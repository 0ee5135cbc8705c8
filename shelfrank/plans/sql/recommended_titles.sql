-- uses: click_cf_recommendations
SELECT uid, rank, gid, score, coalesce(title, '') AS title, count(*) AS copies
FROM click_cf_recommendations JOIN goods_info ON goods_id = gid
GROUP BY ALL
