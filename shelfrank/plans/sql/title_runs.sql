-- The distinct titles of both catalogues, each with its runs of Han and of other letters and digits.
WITH titles AS (
    SELECT false AS in_channel, goods_id AS gid, coalesce(title, '') AS title FROM goods_info
    UNION
    SELECT true, goods_id, coalesce(title, '') FROM goods_channel
)
SELECT *, regexp_extract_all(
    regexp_replace(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '([\x{4E00}-\x{9FFF}]+)', ' \1 ', 'g'),
    '[\p{L}\p{Nd}]+') AS runs
FROM titles
WHERE gid IS NOT NULL
