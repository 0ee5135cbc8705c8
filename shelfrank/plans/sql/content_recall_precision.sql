-- uses: content_recommendations, held_out_pairs
WITH models AS (SELECT 0 AS model),
judged AS (FROM models, content_recommendations),
tests AS (FROM models, held_out_pairs),
-- include: list_quality
SELECT * EXCLUDE (model),
    (SELECT count(*) FROM tests SEMI JOIN counted USING (uid) SEMI JOIN goods_channel ON gid = goods_id) AS reachable
FROM quality
