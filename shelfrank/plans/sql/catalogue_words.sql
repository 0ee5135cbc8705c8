-- uses: title_runs, word_lists
WITH RECURSIVE placed AS (
    SELECT in_channel, gid, title, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM title_runs
), starts AS (
    SELECT run, unnest(range(1, length(run) + 1)) AS start, regexp_matches(run, '^[\x{4E00}-\x{9FFF}]') AS is_han
    FROM (SELECT DISTINCT run FROM placed)
), longest AS (
    SELECT run, start, CASE WHEN is_han THEN coalesce(max(length(word)), 1) ELSE length(run) END AS size
    FROM starts
    LEFT JOIN word_lists ON NOT is_stop AND word[1] = run[start] AND starts_with(run[start:], word)
    GROUP BY run, start, is_han
), cuts AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.* FROM cuts JOIN longest ON longest.run = cuts.run AND longest.start = cuts.start + cuts.size
), kept AS (
    SELECT in_channel, gid, title, list(substr(run, start, size) ORDER BY place, start) AS words
    FROM placed JOIN cuts USING (run)
    WHERE substr(run, start, size) NOT IN (SELECT word FROM word_lists WHERE is_stop)
    GROUP BY ALL
)
SELECT in_channel, gid, title, coalesce(words, []) AS words
FROM title_runs
LEFT JOIN kept USING (in_channel, gid, title)
