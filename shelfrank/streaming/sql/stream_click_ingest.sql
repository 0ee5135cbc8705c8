-- uses: click_ingest
SELECT * FROM click_ingest
