-- uses: click_cf_recommendations, held_out_pairs
WITH asked AS (
    SELECT request_arg AS uid, count(*) AS requests
    FROM store_requests WHERE request_kind = 'predict' AND request_arg IS NOT NULL GROUP BY ALL
), tested AS (
    SELECT uid, count(*) AS relevant, count(rank) AS hits
    FROM held_out_pairs LEFT JOIN click_cf_recommendations USING (uid, gid) GROUP BY ALL
), lists AS (
    SELECT uid, list(gid ORDER BY rank) AS gids, list(score ORDER BY rank) AS scores
    FROM click_cf_recommendations GROUP BY ALL
)
SELECT uid, coalesce(requests, 0) AS requests, gids, scores, coalesce(relevant, 0) AS relevant,
    coalesce(hits, 0) AS hits
FROM asked FULL JOIN tested USING (uid) LEFT JOIN lists USING (uid)
