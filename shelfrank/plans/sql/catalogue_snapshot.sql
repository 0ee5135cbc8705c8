WITH listed AS (
    SELECT 'info' AS catalogue, goods_id AS gid, coalesce(title, '') AS title FROM goods_info
    UNION ALL
    SELECT 'channel', goods_id, coalesce(title, '') FROM goods_channel
)
SELECT catalogue, gid, title, count(*) AS copies, count(*) OVER (PARTITION BY catalogue, gid) > 1 AS conflicting
FROM listed
WHERE gid IS NOT NULL
GROUP BY catalogue, gid, title
