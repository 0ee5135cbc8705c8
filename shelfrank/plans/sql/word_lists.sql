SELECT DISTINCT is_stop, trim(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS word
FROM (SELECT false AS is_stop, word FROM word_dictionary UNION SELECT true, word FROM stop_words)
