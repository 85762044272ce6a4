-- Per day and table, requests whose id finds no label valid at event time.
-- DuckDB over the input tables registered as views under their own names.
WITH apps_s AS (
  SELECT s.* EXCLUDE (valid_from), p.since AS valid_from, p.until AS valid_until
  FROM (SELECT app_id, since, lead(since) OVER (PARTITION BY app_id ORDER BY since) AS until
        FROM (SELECT app_id, valid_from AS since FROM apps UNION SELECT app_id, valid_to FROM apps WHERE valid_to IS NOT NULL)) p
  JOIN apps s ON s.app_id = p.app_id AND s.valid_from <= p.since AND (s.valid_to IS NULL OR p.since < s.valid_to)
  WHERE s.valid_from = (SELECT max(n.valid_from) FROM apps n WHERE n.app_id = p.app_id AND n.valid_from <= p.since AND (n.valid_to IS NULL OR p.since < n.valid_to))
),
geo_devices_s AS (
  SELECT s.* EXCLUDE (valid_from), p.since AS valid_from, p.until AS valid_until
  FROM (SELECT geo_device_id, since, lead(since) OVER (PARTITION BY geo_device_id ORDER BY since) AS until
        FROM (SELECT geo_device_id, valid_from AS since FROM geo_devices UNION SELECT geo_device_id, valid_to FROM geo_devices WHERE valid_to IS NOT NULL)) p
  JOIN geo_devices s ON s.geo_device_id = p.geo_device_id AND s.valid_from <= p.since AND (s.valid_to IS NULL OR p.since < s.valid_to)
  WHERE s.valid_from = (SELECT max(n.valid_from) FROM geo_devices n WHERE n.geo_device_id = p.geo_device_id AND n.valid_from <= p.since AND (n.valid_to IS NULL OR p.since < n.valid_to))
),
advertisers_s AS (
  SELECT s.* EXCLUDE (valid_from), p.since AS valid_from, p.until AS valid_until
  FROM (SELECT advertiser_id, since, lead(since) OVER (PARTITION BY advertiser_id ORDER BY since) AS until
        FROM (SELECT advertiser_id, valid_from AS since FROM advertisers UNION SELECT advertiser_id, valid_to FROM advertisers WHERE valid_to IS NOT NULL)) p
  JOIN advertisers s ON s.advertiser_id = p.advertiser_id AND s.valid_from <= p.since AND (s.valid_to IS NULL OR p.since < s.valid_to)
  WHERE s.valid_from = (SELECT max(n.valid_from) FROM advertisers n WHERE n.advertiser_id = p.advertiser_id AND n.valid_from <= p.since AND (n.valid_to IS NULL OR p.since < n.valid_to))
),
ev AS (
  SELECT event_time, app_id, geo_device_id, coalesce(advertiser_id, '') AS advertiser_id, ad_format,
         is_filled, is_impression, is_click, revenue
  FROM ad_events
),
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM ev),
ua AS (SELECT CAST(ev.event_time AS DATE) AS day, 'apps' AS source, count(*) AS requests,
         count(*) FILTER (WHERE a.app_id IS NULL) AS unmatched_requests,
         count(DISTINCT ev.app_id) FILTER (WHERE a.app_id IS NULL) AS unmatched_ids
       FROM ev LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
       GROUP BY ALL),
ug AS (SELECT CAST(ev.event_time AS DATE) AS day, 'geo_devices' AS source, count(*) AS requests,
         count(*) FILTER (WHERE g.geo_device_id IS NULL) AS unmatched_requests,
         count(DISTINCT ev.geo_device_id) FILTER (WHERE g.geo_device_id IS NULL) AS unmatched_ids
       FROM ev LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
       GROUP BY ALL),
ud AS (SELECT days.day, 'advertisers' AS source, coalesce(x.requests, 0) AS requests, coalesce(x.unmatched_requests, 0) AS unmatched_requests,
         coalesce(x.unmatched_ids, 0) AS unmatched_ids
       FROM days LEFT JOIN (
         SELECT CAST(ev.event_time AS DATE) AS day, count(*) AS requests,
           count(*) FILTER (WHERE d.advertiser_id IS NULL) AS unmatched_requests,
           count(DISTINCT ev.advertiser_id) FILTER (WHERE d.advertiser_id IS NULL) AS unmatched_ids
         FROM ev LEFT JOIN advertisers_s d ON ev.advertiser_id = d.advertiser_id AND d.valid_from <= ev.event_time AND (d.valid_until IS NULL OR ev.event_time < d.valid_until)
         WHERE ev.advertiser_id <> '' GROUP BY ALL) x USING (day)),
u AS (SELECT * FROM ua UNION ALL SELECT * FROM ug UNION ALL SELECT * FROM ud)
SELECT day, source, requests::BIGINT AS requests, unmatched_requests::BIGINT AS unmatched_requests, unmatched_ids::BIGINT AS unmatched_ids,
       CASE WHEN requests = 0 THEN NULL ELSE unmatched_requests / requests END AS share
FROM u
