-- uses: content_recommendations, recommend_store_flatten
SELECT uid, count(*) FILTER (was.gid = now.gid)::INTEGER AS kept, (count(now.gid) - kept)::INTEGER AS added,
    (count(was.gid) - kept)::INTEGER AS dropped, kept / count(*) AS overlap
FROM (SELECT DISTINCT uid, gid FROM recommend_store_flatten) AS was
FULL JOIN content_recommendations AS now USING (uid, gid)
WHERE uid IN (SELECT uid FROM recommend_store INTERSECT SELECT uid FROM content_recommendations)
GROUP BY uid
