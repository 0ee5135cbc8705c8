-- uses: click_cf_recommendations, held_out_pairs
WITH lengths AS (
    SELECT range::INTEGER AS k FROM range(1, 11)
), per_user AS (
    SELECT k, uid, relevant, count(*) AS used, count(hit.gid) AS hits,
        coalesce(sum(1 / log2(rank + 1)) FILTER (hit.gid IS NOT NULL), 0) AS gain
    FROM click_cf_recommendations
    JOIN (SELECT uid, count(*) AS relevant FROM held_out_pairs GROUP BY uid) USING (uid)
    LEFT JOIN held_out_pairs AS hit USING (uid, gid)
    JOIN lengths ON rank <= k
    GROUP BY k, uid, relevant
)
SELECT k, count(uid) AS users, sum(hits) / sum(relevant) AS recall, sum(hits) / sum(used) AS precision,
    avg((hits > 0)::INTEGER) AS hit_rate,
    avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(k, relevant))])) AS ndcg
FROM lengths LEFT JOIN per_user USING (k)
GROUP BY k
