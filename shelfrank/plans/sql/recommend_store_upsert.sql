WITH newest AS (
    SELECT uid, arg_max(recommendations, run_id) AS text, max(run_id) AS run_id FROM recommend_batches GROUP BY uid
)
SELECT uid, coalesce(text, stored.recommendations) AS recommendations, run_id,
    CASE WHEN stored.recommendations IS NULL THEN 'inserted' WHEN text IS NULL THEN 'kept' ELSE 'replaced' END
        AS outcome
FROM recommend_store AS stored
FULL JOIN newest USING (uid)
