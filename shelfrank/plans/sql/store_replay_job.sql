WITH answers AS (
    SELECT request_id, request_kind, request_arg, store_value, store.store_key IS NOT NULL AND NOT EXISTS (
        FROM store_requests AS earlier
        WHERE earlier.request_kind = 'del' AND earlier.request_arg = asked.request_arg
            AND earlier.request_id < asked.request_id
    ) AS found
    FROM store_requests AS asked
    LEFT JOIN (SELECT DISTINCT store_key, store_value FROM click_store) AS store ON store.store_key = request_arg
    WHERE request_kind IN ('get', 'del')
)
SELECT request_id, request_kind, request_arg AS store_key, found,
    CASE WHEN found AND request_kind = 'get' THEN store_value END AS store_value
FROM answers
