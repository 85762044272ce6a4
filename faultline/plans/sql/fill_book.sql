-- Upper median of daily fill and render rates per tier x ad format.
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
fd AS (
  SELECT CASE WHEN a.app_id IS NULL THEN '?' ELSE a.publisher_tier END AS tier, ev.ad_format, CAST(ev.event_time AS DATE) AS day,
         sum(ev.is_filled) / count(*) AS fill,
         CASE WHEN sum(ev.is_filled) = 0 THEN NULL ELSE sum(ev.is_impression) / sum(ev.is_filled) END AS render
  FROM ev LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time
       AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
  WHERE CAST(ev.event_time AS DATE) BETWEEN DATE '2026-06-08' AND DATE '2026-07-05' AND isodow(CAST(ev.event_time AS DATE)) <= 5
  GROUP BY ALL
),
fb AS (
  SELECT tier, ad_format,
         list_sort(list(fill) FILTER (WHERE fill IS NOT NULL))[count(fill) // 2 + 1] AS fill_rate,
         CASE WHEN count(render) = 0 THEN NULL ELSE list_sort(list(render) FILTER (WHERE render IS NOT NULL))[count(render) // 2 + 1] END AS render_rate
  FROM fd GROUP BY ALL
)
SELECT * FROM fb
