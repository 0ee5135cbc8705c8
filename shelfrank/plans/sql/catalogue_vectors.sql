-- uses: catalogue_words
WITH axes AS (
    SELECT in_channel, gid, title, axis, count(*) AS known, sum(value::DOUBLE) / any_value(size) AS mean
    FROM (SELECT in_channel, gid, title, len(words) AS size, unnest(words) AS word FROM catalogue_words)
    JOIN (SELECT word, unnest(vector) AS value, generate_subscripts(vector, 1) AS axis FROM word_vectors) USING (word)
    GROUP BY in_channel, gid, title, axis
), means AS (
    SELECT in_channel, gid, title, known, list(mean ORDER BY axis) AS mean FROM axes GROUP BY ALL
)
SELECT in_channel, gid, title, len(words)::INTEGER AS word_count, coalesce(known, 0)::INTEGER AS known_count,
    coalesce(mean, [0::DOUBLE FOR axis IN range(100)]) AS vector,
    nullif(sqrt(list_dot_product(mean, mean)), 0) AS length
FROM catalogue_words
LEFT JOIN means USING (in_channel, gid, title)
