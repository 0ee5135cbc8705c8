WITH texts AS (
    SELECT uid, CASE WHEN json_valid(recommendations) THEN recommendations END AS text FROM recommend_store
), elements AS (
    SELECT uid, unnest(json_extract(text, '$[*]')) AS element,
        generate_subscripts(json_extract(text, '$[*]'), 1)::INTEGER AS rank
    FROM texts
    WHERE json_type(text) = 'ARRAY'
)
SELECT uid, rank, json_extract_string(element, '$.gid') AS gid,
    CASE WHEN json_type(element, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN json_extract_string(element, '$.score')::DOUBLE END AS score
FROM elements
WHERE json_type(element, '$.gid') = 'VARCHAR'
