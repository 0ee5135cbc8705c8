-- Fragment: totals for each of the `models`, from `judged` and `tests` (both model, uid, gid).
counted AS (
    SELECT model, uid FROM judged INTERSECT SELECT model, uid FROM tests
), marks AS (
    SELECT model, uid, judged.gid AS listed, tests.gid AS wanted
    FROM judged FULL JOIN tests USING (model, uid, gid)
), quality AS (
    SELECT model, count(DISTINCT uid) AS users, count(*) FILTER (listed = wanted) AS hits, count(wanted) AS relevant,
        count(listed) AS recommended, hits / nullif(relevant, 0) AS recall, hits / nullif(recommended, 0) AS precision
    FROM models
    LEFT JOIN (FROM marks SEMI JOIN counted USING (model, uid)) USING (model)
    GROUP BY model
)
