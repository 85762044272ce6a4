-- Pooled training rate of each book cell against the upper median of its daily rates.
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
tr AS (
  SELECT ev.*, CAST(ev.event_time AS DATE) AS day,
         CASE WHEN g.geo_device_id IS NULL THEN '?' ELSE g.country END AS country_d,
         CASE WHEN a.app_id IS NULL THEN '?' ELSE a.publisher_tier END AS tier_d
  FROM ev
  LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
  LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
  WHERE CAST(ev.event_time AS DATE) BETWEEN DATE '2026-06-08' AND DATE '2026-07-05' AND isodow(CAST(ev.event_time AS DATE)) <= 5
),
dl AS (
  SELECT 'fill_rate' AS metric, tier_d AS driver, ad_format, day, sum(is_filled)::DOUBLE AS num, count(*)::DOUBLE AS den FROM tr GROUP BY ALL
  UNION ALL
  SELECT 'render_rate', tier_d, ad_format, day, sum(is_impression)::DOUBLE, sum(is_filled)::DOUBLE FROM tr GROUP BY ALL
  UNION ALL
  SELECT 'ecpm', country_d, ad_format, day, 1000 * sum(revenue), count(*)::DOUBLE FROM tr WHERE is_impression = 1 GROUP BY ALL
),
c AS (
  SELECT metric, driver, ad_format,
         CASE WHEN sum(den) = 0 THEN NULL ELSE sum(num) / sum(den) END AS pooled,
         CASE WHEN count(*) FILTER (WHERE den > 0) = 0 THEN NULL
              ELSE list_sort(list(num / den) FILTER (WHERE den > 0))[(count(*) FILTER (WHERE den > 0)) // 2 + 1] END AS median_daily,
         (count(*) FILTER (WHERE den > 0))::BIGINT AS days
  FROM dl GROUP BY ALL
)
SELECT metric, driver, ad_format, pooled, median_daily,
       CASE WHEN median_daily IS NULL OR median_daily = 0 OR pooled IS NULL THEN NULL ELSE 100 * (pooled / median_daily - 1) END AS gap_pct, days
FROM c
