-- uses: click_cf_recommendations, held_out_pairs
WITH models AS (SELECT 0 AS model),
judged AS (FROM models, click_cf_recommendations),
tests AS (FROM models, held_out_pairs),
-- include: list_quality
SELECT * EXCLUDE (model) FROM quality
