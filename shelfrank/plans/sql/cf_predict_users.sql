-- uses: click_cf_recommendations
SELECT request_id, coalesce(rank, 0) AS rank, request_arg AS uid, gid, score
FROM store_requests
LEFT JOIN click_cf_recommendations AS picks ON picks.uid = request_arg
WHERE request_kind = 'predict'
