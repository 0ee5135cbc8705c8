-- uses: title_words
SELECT word, count(*) AS occurrences, count(DISTINCT gid) AS goods, word IN (SELECT word FROM word_vectors) AS in_model
FROM (SELECT gid, unnest(words) AS word FROM title_words)
GROUP BY word
