-- uses: recommend_store_flatten
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY stored.rank)::INTEGER AS rank, gid, score
FROM recommend_store_flatten AS stored
SEMI JOIN goods_channel ON gid = goods_id
