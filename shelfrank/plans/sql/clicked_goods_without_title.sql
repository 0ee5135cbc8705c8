-- uses: click_ingest, title_vectors
SELECT gid, CASE WHEN words IS NULL THEN 'unlisted' WHEN words = 0 THEN 'no_words' ELSE 'unknown_words' END AS reason,
    count(*) AS clicks, count(DISTINCT uid) AS users
FROM click_ingest
LEFT JOIN (SELECT gid, max(word_count) AS words, max(known_count) AS known FROM title_vectors GROUP BY gid) USING (gid)
WHERE coalesce(known, 0) = 0
GROUP BY gid, reason
