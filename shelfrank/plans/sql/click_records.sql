-- Each click key once, with its ids and its first fault, if any.
WITH records AS (
    SELECT DISTINCT *, CASE WHEN json_valid(store_value) THEN store_value END AS value
    FROM click_store
    WHERE starts_with(store_key, 'click:')
), fields AS (
    SELECT *,
        CASE WHEN json_type(value, '$.userkey') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN nullif(json_extract_string(value, '$.userkey'), '') END AS uid,
        CASE WHEN json_type(value, '$.gid') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN nullif(json_extract_string(value, '$.gid'), '') END AS gid
    FROM records
)
SELECT store_key, store_value, event_time, uid, gid,
    CASE WHEN store_value IS NULL THEN 'no_value'
        WHEN json_type(value) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN uid IS NULL THEN 'bad_userkey'
        WHEN gid IS NULL THEN 'bad_gid' END AS reason
FROM fields
