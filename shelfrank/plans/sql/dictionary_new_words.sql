-- uses: title_runs, word_lists
WITH RECURSIVE han AS (
    SELECT * FROM (SELECT gid, unnest(runs) AS run FROM title_runs WHERE NOT in_channel)
    WHERE regexp_matches(run, '^[\x{4E00}-\x{9FFF}]')
), longest AS (
    SELECT run, start, max(length(word)) AS taken
    FROM (SELECT DISTINCT run, unnest(range(1, length(run) + 1)) AS start FROM han)
    LEFT JOIN word_lists ON NOT is_stop AND word[1] = run[start] AND starts_with(run[start:], word)
    GROUP BY run, start
), cuts AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.* FROM cuts
    JOIN longest ON longest.run = cuts.run AND longest.start = cuts.start + coalesce(cuts.taken, 1)
), loose AS (
    SELECT run, start FROM cuts WHERE taken IS NULL AND run[start] NOT IN (SELECT word FROM word_lists WHERE is_stop)
), places AS (
    SELECT run, a.start, size
    FROM loose AS a CROSS JOIN range(1, 5) AS sizes(size) JOIN loose AS b USING (run)
    WHERE b.start >= a.start AND b.start < a.start + size
    GROUP BY ALL HAVING count(*) = size
), strings AS (
    SELECT substr(run, start, size) AS word, count(*) AS occurrences, count(DISTINCT gid) AS goods,
        least(count(DISTINCT (' ' || run)[start]), count(DISTINCT (run || ' ')[start + size]))::INTEGER AS variety
    FROM han JOIN places USING (run)
    GROUP BY 1
)
SELECT whole.* EXCLUDE (cut), min(whole.occurrences / sqrt(head.occurrences::DOUBLE * tail.occurrences)) AS cohesion
FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM strings WHERE variety >= 3) AS whole
JOIN strings AS head ON head.word = whole.word[:cut]
JOIN strings AS tail ON tail.word = whole.word[cut + 1:]
GROUP BY ALL
HAVING round(cohesion, 9) >= 0.1
