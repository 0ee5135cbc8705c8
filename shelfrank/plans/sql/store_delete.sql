WITH asked AS (
    SELECT DISTINCT request_arg AS store_key FROM store_requests WHERE request_kind = 'del' AND request_arg IS NOT NULL
)
SELECT (SELECT count(*) FROM asked) AS requested,
    (SELECT count(*) FROM asked SEMI JOIN click_store USING (store_key)) AS deleted,
    (SELECT count(DISTINCT store_key) FROM click_store ANTI JOIN asked USING (store_key)) AS remaining
