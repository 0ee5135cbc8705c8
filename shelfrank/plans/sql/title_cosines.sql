-- Every good against every channel good.
-- uses: catalogue_vectors
SELECT a.gid, b.gid AS channel_gid,
    max(coalesce(list_dot_product(a.vector, b.vector) / (a.length * b.length), 0)) AS score
FROM catalogue_vectors AS a, catalogue_vectors AS b
WHERE NOT a.in_channel AND b.in_channel
GROUP BY ALL
