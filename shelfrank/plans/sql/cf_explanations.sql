WITH
-- include: preference_rules
SELECT uid, gid, score, count(*) OVER (PARTITION BY uid, gid)::INTEGER AS sources, source AS top_source,
    amount AS top_amount
FROM (SELECT uid, gid, score, source, sum(amount) AS amount FROM picks JOIN amounts USING (uid, gid) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY uid, gid ORDER BY round(amount, 6) DESC, source) = 1
