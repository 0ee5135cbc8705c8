-- Every window of every item against every place of every document.
WITH worded AS MATERIALIZED (
    SELECT *, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (
        SELECT row_number() OVER () AS row, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
    )
), windows AS (
    SELECT item_id, words[start:start + 12] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS start FROM worded WHERE row IS NULL)
    WHERE len(words) > 0
), places AS (
    SELECT row, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[spot:spot + size - 1], ' ') FOR spot IN range(1, len(words) - size + 2)])
            AS stretch
    FROM worded, (SELECT DISTINCT len(passage) AS size FROM windows)
    WHERE row IS NOT NULL
), hits AS (
    SELECT row, len(list_distinct(flatten(list(range(start, start + size))))) AS hit,
        list_sort(list_distinct(list(item_id))) AS items
    FROM places JOIN windows ON stretch = array_to_string(passage, ' ')
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (row)
WHERE row IS NOT NULL
