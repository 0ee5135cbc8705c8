SELECT request_id, request_arg AS store_key, store_value
FROM store_requests
LEFT JOIN (SELECT DISTINCT store_key, store_value FROM click_store) AS store ON store.store_key = request_arg
WHERE request_kind = 'get'
