-- uses: click_ingest
WITH aged AS (
    SELECT store_key FROM click_ingest WHERE event_time::DATE <= (SELECT max(event_time)::DATE - 14 FROM click_ingest)
)
SELECT DISTINCT store_key, IF(store_key IN (FROM aged), 'archive', 'store') AS place, store_value, event_time
FROM click_store
