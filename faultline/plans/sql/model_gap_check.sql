-- Segments off expectation in one direction on every scored day.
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
pb AS (
  SELECT CASE WHEN g.geo_device_id IS NULL THEN '?' ELSE g.country END AS country, ev.ad_format,
         1000 * sum(ev.revenue) / count(*) AS ecpm
  FROM ev LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time
       AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
  WHERE ev.is_impression = 1 AND CAST(ev.event_time AS DATE) BETWEEN DATE '2026-06-08' AND DATE '2026-07-05' AND isodow(CAST(ev.event_time AS DATE)) <= 5
  GROUP BY ALL
),
lr AS (
  SELECT ev.*,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.category END AS category,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.publisher_tier END AS publisher_tier,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.region END AS region,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.country END AS country,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.device_model END AS device_model,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.os_version END AS os_version,
    CASE WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.vertical END AS vertical,
    CASE WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.campaign_type END AS campaign_type
  FROM ev
  LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
  LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
  LEFT JOIN advertisers_s d ON ev.advertiser_id = d.advertiser_id AND d.valid_from <= ev.event_time AND (d.valid_until IS NULL OR ev.event_time < d.valid_until)
),
pr AS (
  SELECT lr.*, CAST(lr.event_time AS DATE) AS day, pb.ecpm AS book_ecpm
  FROM lr
  LEFT JOIN geo_devices_s g2 ON lr.geo_device_id = g2.geo_device_id AND g2.valid_from <= lr.event_time
       AND (g2.valid_until IS NULL OR lr.event_time < g2.valid_until)
  JOIN pb ON pb.country = CASE WHEN g2.geo_device_id IS NULL THEN '?' ELSE g2.country END AND pb.ad_format = lr.ad_format
  WHERE lr.is_impression = 1
),
er AS (
SELECT day, 'TOTAL' AS dimension, 'all' AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'ad_format' AS dimension, ad_format AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'category' AS dimension, category AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'publisher_tier' AS dimension, publisher_tier AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'region' AS dimension, region AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'country' AS dimension, country AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'device_model' AS dimension, device_model AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'os_version' AS dimension, os_version AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'vertical' AS dimension, vertical AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
UNION ALL
SELECT day, 'campaign_type' AS dimension, campaign_type AS value, count(*)::BIGINT AS impressions, sum(revenue) AS revenue, sum(book_ecpm / 1000) AS revenue_expected FROM pr GROUP BY ALL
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
),
lf AS (
  SELECT ev.*,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.category END AS category,
    CASE WHEN a.app_id IS NULL THEN 'unknown' ELSE a.publisher_tier END AS publisher_tier,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.region END AS region,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.country END AS country,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.device_model END AS device_model,
    CASE WHEN g.geo_device_id IS NULL THEN 'unknown' ELSE g.os_version END AS os_version,
    CASE WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.vertical END AS vertical,
    CASE WHEN d.advertiser_id IS NULL THEN 'unknown' ELSE d.campaign_type END AS campaign_type
  FROM ev
  LEFT JOIN apps_s a ON ev.app_id = a.app_id AND a.valid_from <= ev.event_time AND (a.valid_until IS NULL OR ev.event_time < a.valid_until)
  LEFT JOIN geo_devices_s g ON ev.geo_device_id = g.geo_device_id AND g.valid_from <= ev.event_time AND (g.valid_until IS NULL OR ev.event_time < g.valid_until)
  LEFT JOIN advertisers_s d ON ev.advertiser_id = d.advertiser_id AND d.valid_from <= ev.event_time AND (d.valid_until IS NULL OR ev.event_time < d.valid_until)
),
sr AS (
  SELECT lf.*, CAST(lf.event_time AS DATE) AS day, fb.fill_rate AS bf, fb.render_rate AS br
  FROM lf
  LEFT JOIN apps_s a2 ON lf.app_id = a2.app_id AND a2.valid_from <= lf.event_time
       AND (a2.valid_until IS NULL OR lf.event_time < a2.valid_until)
  JOIN fb ON fb.tier = CASE WHEN a2.app_id IS NULL THEN '?' ELSE a2.publisher_tier END AND fb.ad_format = lf.ad_format
),
ef AS (
SELECT day, 'TOTAL' AS dimension, 'all' AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'ad_format' AS dimension, ad_format AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'category' AS dimension, category AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'publisher_tier' AS dimension, publisher_tier AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'region' AS dimension, region AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'country' AS dimension, country AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'device_model' AS dimension, device_model AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
UNION ALL
SELECT day, 'os_version' AS dimension, os_version AS value, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(bf) AS fills_expected, sum(is_impression)::BIGINT AS impressions, sum(bf * br) AS imps_expected, sum(revenue) AS revenue FROM sr GROUP BY ALL
),
rs AS (
  SELECT day, dimension, value, 'fill_rate' AS metric,
         fills_expected / requests AS p, fills / requests AS obs, requests::DOUBLE AS n,
         (fills - fills_expected) * CASE WHEN fills = 0 OR impressions = 0 THEN NULL ELSE impressions / fills * (revenue / impressions) END AS impact,
         'jun_fillbook_tier_x_format' AS src
  FROM ef WHERE requests >= 5000
  UNION ALL
  SELECT day, dimension, value, 'render_rate',
         CASE WHEN fills_expected = 0 THEN NULL ELSE imps_expected / fills_expected END,
         CASE WHEN fills = 0 THEN NULL ELSE impressions / fills END, fills::DOUBLE,
         (impressions - fills * CASE WHEN fills_expected = 0 THEN NULL ELSE imps_expected / fills_expected END)
           * CASE WHEN impressions = 0 THEN NULL ELSE revenue / impressions END,
         'jun_fillbook_tier_x_format'
  FROM ef WHERE requests >= 5000
),
rz AS (
  SELECT *, (obs - p) / (1.6 * sqrt(CASE WHEN n = 0 THEN NULL ELSE p * (1 - p) / n END) + 1e-12) AS zu FROM rs
),
pz AS (
  SELECT day, dimension, value, 'ecpm' AS metric,
         1000 * revenue_expected / impressions AS p, 1000 * revenue / impressions AS obs, NULL::DOUBLE AS n,
         revenue - revenue_expected AS impact, 'jun_pricebook_country_x_format' AS src,
         (revenue / revenue_expected - 1) / 0.005 AS zu
  FROM er WHERE impressions >= 2000
),
allz AS (SELECT * FROM rz UNION ALL SELECT * FROM pz),
al AS (
  SELECT day, CASE WHEN dimension = 'TOTAL' THEN 'total' ELSE 'segment' END AS scope, dimension, value AS segment, metric,
         round_even(p, 6) AS baseline, round_even(obs, 6) AS observed,
         round_even(100 * (obs / p - 1), 2) AS deviation_pct, round_even(zu, 2) AS z,
         CASE WHEN abs(round_even(zu, 2)) >= 15 THEN 'P1' WHEN abs(round_even(zu, 2)) >= 8 THEN 'P2' ELSE 'P3' END AS severity,
         round_even(impact, 2) AS revenue_impact_usd, src AS baseline_source
  FROM allz WHERE abs(zu) > 8
),
sc AS (SELECT * FROM allz WHERE dimension <> 'TOTAL')
SELECT dimension, value AS segment, metric, count(zu)::BIGINT AS days_scored,
       count(*) FILTER (WHERE zu < -3)::BIGINT AS days_low, count(*) FILTER (WHERE zu > 3)::BIGINT AS days_high,
       median(round_even(100 * (obs / p - 1), 2)) AS median_dev_pct
FROM sc GROUP BY ALL
HAVING count(zu) >= 5 AND (count(*) FILTER (WHERE zu < -3) = count(zu) OR count(*) FILTER (WHERE zu > 3) = count(zu))
