-- uses: title_runs, word_lists
SELECT gid, title, list_filter(
    flatten([
        CASE WHEN regexp_matches(run, '^[\x{4E00}-\x{9FFF}]{2}')
            THEN [substr(run, start, 2) FOR start IN range(1, length(run))] ELSE [run] END
        FOR run IN runs
    ]),
    lambda token: NOT list_contains(stops, token)) AS tokens
FROM title_runs, (SELECT coalesce(list(word), []) AS stops FROM word_lists WHERE is_stop)
WHERE NOT in_channel
