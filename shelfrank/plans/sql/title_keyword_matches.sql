-- uses: title_words
WITH counts AS (
    SELECT *, count(*) AS uses
    FROM (SELECT in_channel, gid, title, unnest(words) AS word FROM catalogue_words)
    GROUP BY ALL
), weights AS (
    SELECT *, uses * ln(
        (SELECT count(*) + 1 FROM title_words) / (count(*) FILTER (NOT in_channel) OVER (PARTITION BY word) + 1)
    ) AS weight
    FROM counts
), scaled AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY in_channel, gid, title)) AS part
    FROM weights
    WHERE weight > 0
), cosines AS (
    SELECT a.gid, b.gid AS channel_gid, sum(a.part * b.part) AS cosine
    FROM scaled AS a JOIN scaled AS b USING (word)
    WHERE NOT a.in_channel AND b.in_channel
    GROUP BY a.gid, a.title, b.gid, b.title
)
SELECT gid, row_number() OVER (PARTITION BY gid ORDER BY round(max(cosine), 9) DESC, channel_gid)::INTEGER AS rank,
    channel_gid, max(cosine) AS score
FROM cosines
GROUP BY gid, channel_gid
QUALIFY rank <= 30
