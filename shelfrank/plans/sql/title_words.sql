-- uses: catalogue_words
SELECT gid, title, words FROM catalogue_words WHERE NOT in_channel
