-- Fragment: item-based collaborative filtering, once for each model. It reads
-- interactions (model, uid, gid, score) and settings (model, min_visits, min_cosine, list_length).
legal AS (
    SELECT *, count(*) OVER (PARTITION BY model, gid) AS visits
    FROM interactions
    QUALIFY count(*) FILTER (score > 0) OVER (PARTITION BY model, uid) BETWEEN 1 AND 1000
), history AS (
    SELECT model, uid, gid, row_number() OVER (PARTITION BY model, uid ORDER BY round(score, 9) DESC, gid) AS place
    FROM legal
    WHERE score > 0
), norms AS (
    SELECT model, gid, sum(score * score) AS norm FROM legal GROUP BY ALL HAVING norm > 0
), scored AS (
    SELECT DISTINCT model, uid, gid, score FROM legal JOIN settings USING (model) WHERE visits >= min_visits
), dots AS (
    SELECT model, gid, other, count(DISTINCT uid) AS users, sum(product) AS dot
    FROM (
        SELECT DISTINCT model, uid, a.gid, b.gid AS other, a.score * b.score AS product
        FROM scored AS a JOIN scored AS b USING (model, uid)
        WHERE a.gid != b.gid
    )
    GROUP BY ALL
), cosines AS (
    SELECT dots.*, list_length, dot / sqrt(a.norm * b.norm) AS cosine
    FROM dots
    JOIN settings USING (model)
    JOIN norms AS a USING (model, gid)
    JOIN norms AS b ON b.model = dots.model AND b.gid = other
    WHERE round(cosine, 9) >= min_cosine
), neighbours AS (
    SELECT model, gid, other, cosine, cosine / max(cosine) OVER (PARTITION BY model, gid) AS similarity,
        row_number() OVER (PARTITION BY model, gid ORDER BY round(cosine, 9) DESC, other)::INTEGER AS rank
    FROM cosines
    QUALIFY rank <= list_length
), sources AS (
    SELECT * FROM scored
    SEMI JOIN neighbours USING (model, gid)
    ANTI JOIN (FROM history WHERE place > 100) USING (model, uid, gid)
), amounts AS (
    SELECT DISTINCT model, uid, gid AS source, gid, 1::DOUBLE AS amount FROM sources
    UNION ALL
    SELECT * FROM (
        SELECT model, uid, sources.gid AS source, other AS gid, similarity * score AS amount
        FROM sources JOIN neighbours USING (model, gid)
    )
    ANTI JOIN (FROM history WHERE place <= 100) USING (model, uid, gid)
), totals AS (
    SELECT model, uid, gid, sum(amount) AS score FROM amounts GROUP BY ALL
), picks AS (
    SELECT model, uid, row_number() OVER (PARTITION BY model, uid ORDER BY round(score, 6) DESC, gid)::INTEGER AS rank,
        gid, score
    FROM totals
    QUALIFY rank <= 10
)
