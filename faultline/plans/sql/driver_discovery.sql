-- Spread of fill rates across each dimension with another held fixed, over training weekdays.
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
lab AS (
  SELECT ev.*,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.category END AS category,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.publisher_tier END AS publisher_tier,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.region END AS region,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.country END AS country,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.device_model END AS device_model,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.os_version END AS os_version,
    CASE WHEN ev.advertiser_id = '' THEN 'UNFILLED' WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.vertical END AS vertical,
    CASE WHEN ev.advertiser_id = '' THEN 'UNFILLED' WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.campaign_type END AS campaign_type
  FROM ev
  LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
  LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
  LEFT JOIN advertisers_s d ON ev.advertiser_id = d.advertiser_id AND d.valid_from <= ev.event_time AND (d.valid_until IS NULL OR ev.event_time < d.valid_until)
)
, tr AS (SELECT * FROM lab WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-08' AND DATE '2026-07-05' AND isodow(CAST(event_time AS DATE)) <= 5)
SELECT 'none' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'none' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT 'all' AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'ad_format' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT ad_format AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'category' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT category AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'publisher_tier' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT publisher_tier AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'region' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT region AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'country' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT country AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'device_model' AS fixed_dim, 'os_version' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT device_model AS fv, os_version AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'ad_format' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, ad_format AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'category' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, category AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'publisher_tier' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, publisher_tier AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'region' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, region AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'country' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, country AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
UNION ALL
SELECT 'os_version' AS fixed_dim, 'device_model' AS varied_dim, sum(spread_f * gd) / sum(gd) AS spread FROM (
  SELECT fv, sqrt(sum(d / gd * pow(n / d - gn / gd, 2))) AS spread_f, any_value(gd) AS gd FROM (
    SELECT fv, n, d, sum(n) OVER (PARTITION BY fv) AS gn, sum(d) OVER (PARTITION BY fv) AS gd FROM (
      SELECT os_version AS fv, device_model AS vv, sum(is_filled)::DOUBLE AS n, count(*)::DOUBLE AS d FROM tr GROUP BY ALL)
  ) WHERE d > 0 GROUP BY fv)
