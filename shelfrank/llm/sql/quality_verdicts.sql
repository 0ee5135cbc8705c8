WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT md5(body) AS digest, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[spot:spot + 7], ' ') FOR spot IN range(1, len(words) - 6)]) AS passage
    FROM (SELECT DISTINCT body, words FROM cut)
), repeats AS (
    SELECT digest, len(list_distinct(flatten(list(range(start, start + 8))))) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY digest, passage) > 1)
    GROUP BY digest
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS letters,
        (n_words < 20)::BIGINT
            + 2 * (100 * n_repeat_words > 30 * n_words)::INT
            + 4 * (10 * n_symbols > n_words)::INT
            + 8 * (100 * n_dup_lines > 30 * len(lines))::INT
            + 16 * (100 * length(regexp_replace(body, '\P{Lu}', '', 'g')) > 60 * letters)::INT
            + 32 * (2 * letters < word_chars)::INT
            + 64 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
            + 128 * (10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•]\s')]) > 9 * len(lines))::INT
            + 256 * (10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) > 3 * len(lines))::INT
            AS failures
    FROM cut LEFT JOIN repeats ON digest = md5(body)
), judged AS (
    SELECT *, failures & 63 = 0 AND bit_count(failures) <= 1 AS kept,
        [place FOR place IN range(9)
            IF NOT kept AND (failures & ~(1 << place)) & 63 = 0 AND bit_count(failures & ~(1 << place)) <= 1] AS saving
    FROM measured
), costs AS (
    SELECT place, count(*) AS regained_documents FROM (SELECT unnest(saving) AS place FROM judged) GROUP BY place
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failures & 3 != 0 AS base_failed,
    kept, failures, 2 AS policy_version,
    ['too_short', 'repeated_passages', 'many_symbols', 'repeated_lines', 'shouting', 'few_letters', 'odd_word_length',
        'bullet_list', 'teasers'][place + 1] AS decisive_rule, regained_documents
FROM judged LEFT JOIN costs ON place = saving[1]
