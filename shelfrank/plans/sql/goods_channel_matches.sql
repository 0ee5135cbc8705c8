-- uses: title_cosines
SELECT gid, row_number() OVER (PARTITION BY gid ORDER BY round(score, 9) DESC, channel_gid)::INTEGER AS rank,
    channel_gid, score
FROM title_cosines
QUALIFY rank <= 30
