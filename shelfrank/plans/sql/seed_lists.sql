-- Fragment: the best channel goods for `seeds` (uid, gid).
-- uses: title_cosines
lists AS (
    SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY round(best, 9) DESC, channel_gid)::INTEGER AS rank,
        channel_gid AS gid, best AS score
    FROM (SELECT uid, channel_gid, max(score) AS best FROM seeds JOIN title_cosines USING (gid) GROUP BY ALL)
    QUALIFY rank <= 30
)
