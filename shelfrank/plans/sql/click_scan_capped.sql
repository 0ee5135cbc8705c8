-- uses: click_ingest
SELECT store_key, uid, gid, score FROM click_ingest ORDER BY store_key LIMIT 150000
