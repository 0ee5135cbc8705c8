-- uses: click_ingest, recommend_store_flatten
SELECT request_id, request_arg AS uid, count(click.gid) AS clicks, count(listed.gid) AS listed_clicks
FROM store_requests AS request
LEFT JOIN click_ingest AS click ON click.uid = request_arg
    AND click.event_time >= request.event_time AND click.event_time < request.event_time + INTERVAL 30 MINUTE
LEFT JOIN (SELECT DISTINCT uid, gid FROM recommend_store_flatten) AS listed
    ON listed.uid = click.uid AND listed.gid = click.gid
WHERE request_kind = 'predict' AND request_arg IS NOT NULL AND request.event_time IS NOT NULL
GROUP BY request_id, request_arg
