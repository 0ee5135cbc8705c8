-- uses: content_recommendations
SELECT gid, count(uid) AS users, count(*) FILTER (rank = 1) AS first_places, avg(rank) AS mean_rank,
    count(uid) / (SELECT nullif(count(DISTINCT uid), 0) FROM content_recommendations) AS user_share
FROM (SELECT DISTINCT goods_id AS gid FROM goods_channel WHERE goods_id IS NOT NULL)
LEFT JOIN content_recommendations USING (gid)
GROUP BY gid
