-- uses: click_ingest
SELECT * FROM click_ingest QUALIFY count(*) OVER (PARTITION BY uid) <= 1000
