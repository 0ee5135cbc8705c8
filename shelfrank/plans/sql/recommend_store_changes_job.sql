SELECT run_id, uid, runs.recommendations,
    coalesce(lag(runs.recommendations) OVER in_order, stored.recommendations) AS previous,
    lead(run_id) OVER in_order IS NULL AS served
FROM (SELECT DISTINCT * FROM recommend_batches) AS runs
LEFT JOIN recommend_store AS stored USING (uid)
WINDOW in_order AS (PARTITION BY uid ORDER BY run_id)
