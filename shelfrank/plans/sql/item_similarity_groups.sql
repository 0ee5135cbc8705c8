-- uses: item_pair_cosine
WITH RECURSIVE links AS (
    SELECT unnest([gid_a, gid_b]) AS gid, unnest([gid_b, gid_a]) AS other
    FROM item_pair_cosine
    WHERE round(cosine, 9) >= 0.5
), reached AS (
    SELECT gid, gid AS origin FROM links GROUP BY gid HAVING gid < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (gid) WHERE other > origin
)
SELECT gid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT gid, min(origin) AS group_id FROM reached GROUP BY gid)
