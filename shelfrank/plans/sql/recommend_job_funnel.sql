-- uses: legal_clicks, content_recommendations
SELECT 'clicks' AS stage, count(*) AS row_count, count(DISTINCT uid) AS users, count(DISTINCT gid) AS goods
FROM click_ingest
UNION ALL
SELECT 'legal_clicks', count(*), count(DISTINCT uid), count(DISTINCT gid) FROM legal_clicks
UNION ALL
SELECT 'cf_picks', count(*), count(DISTINCT uid), count(DISTINCT gid) FROM click_cf_recommendations
UNION ALL
SELECT 'titled_picks', count(*), count(DISTINCT uid), count(DISTINCT gid)
FROM click_cf_recommendations SEMI JOIN goods_info ON gid = goods_id
UNION ALL
SELECT 'final', count(*), count(DISTINCT uid), count(DISTINCT gid) FROM content_recommendations
