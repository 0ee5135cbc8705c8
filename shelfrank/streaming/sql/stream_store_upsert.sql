-- uses: recommend_store_upsert
SELECT uid, recommendations, run_id FROM recommend_store_upsert
