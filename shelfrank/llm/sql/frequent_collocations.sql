-- Every phrase of up to three words is counted where it stands, and every cut of every candidate is scored.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[start:start + size - 1], ' ') AS phrase, size, count(*) AS uses
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 4) AS sizes(size))
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND uses >= 10
), scored AS (
    SELECT c.lang, c.phrase, c.uses AS a, front.uses AS l, back.uses AS r,
        (1000000::HUGEINT * c.uses * c.uses // (front.uses::HUGEINT * back.uses))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM candidates) AS c
    JOIN counts AS front ON front.lang = c.lang AND front.phrase = array_to_string(words[:cut], ' ')
    JOIN counts AS back ON back.lang = c.lang AND back.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
), hosts AS (
    SELECT lang, uses, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase
    FROM candidates WHERE size = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(uses)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM hosts WHERE hosts.lang = scored.lang AND hosts.phrase = scored.phrase AND 100 * uses >= 50 * a)
QUALIFY rank <= 2000
