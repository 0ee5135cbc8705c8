-- uses: click_records
SELECT store_key, uid, gid, 1::DOUBLE AS score, event_time FROM click_records WHERE reason IS NULL
