-- uses: catalogue_vectors
SELECT gid, title, word_count, known_count, vector FROM catalogue_vectors WHERE NOT in_channel
