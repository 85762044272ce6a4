-- Share of ids whose label changed between the older and the newer snapshot.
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
dr AS (
SELECT 'apps' AS source, 'category' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_category IS DISTINCT FROM n_category)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT app_id AS id, category AS o_category, publisher_tier AS o_publisher_tier, true AS io FROM apps_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT app_id AS id, category AS n_category, publisher_tier AS n_publisher_tier, true AS inw FROM apps_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'apps' AS source, 'publisher_tier' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_publisher_tier IS DISTINCT FROM n_publisher_tier)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT app_id AS id, category AS o_category, publisher_tier AS o_publisher_tier, true AS io FROM apps_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT app_id AS id, category AS n_category, publisher_tier AS n_publisher_tier, true AS inw FROM apps_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'apps' AS source, 'any' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND (o_category IS DISTINCT FROM n_category OR o_publisher_tier IS DISTINCT FROM n_publisher_tier))::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT app_id AS id, category AS o_category, publisher_tier AS o_publisher_tier, true AS io FROM apps_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT app_id AS id, category AS n_category, publisher_tier AS n_publisher_tier, true AS inw FROM apps_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'geo_devices' AS source, 'region' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_region IS DISTINCT FROM n_region)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT geo_device_id AS id, region AS o_region, country AS o_country, device_model AS o_device_model, os_version AS o_os_version, true AS io FROM geo_devices_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT geo_device_id AS id, region AS n_region, country AS n_country, device_model AS n_device_model, os_version AS n_os_version, true AS inw FROM geo_devices_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'geo_devices' AS source, 'country' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_country IS DISTINCT FROM n_country)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT geo_device_id AS id, region AS o_region, country AS o_country, device_model AS o_device_model, os_version AS o_os_version, true AS io FROM geo_devices_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT geo_device_id AS id, region AS n_region, country AS n_country, device_model AS n_device_model, os_version AS n_os_version, true AS inw FROM geo_devices_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'geo_devices' AS source, 'device_model' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_device_model IS DISTINCT FROM n_device_model)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT geo_device_id AS id, region AS o_region, country AS o_country, device_model AS o_device_model, os_version AS o_os_version, true AS io FROM geo_devices_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT geo_device_id AS id, region AS n_region, country AS n_country, device_model AS n_device_model, os_version AS n_os_version, true AS inw FROM geo_devices_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'geo_devices' AS source, 'os_version' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_os_version IS DISTINCT FROM n_os_version)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT geo_device_id AS id, region AS o_region, country AS o_country, device_model AS o_device_model, os_version AS o_os_version, true AS io FROM geo_devices_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT geo_device_id AS id, region AS n_region, country AS n_country, device_model AS n_device_model, os_version AS n_os_version, true AS inw FROM geo_devices_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'geo_devices' AS source, 'any' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND (o_region IS DISTINCT FROM n_region OR o_country IS DISTINCT FROM n_country OR o_device_model IS DISTINCT FROM n_device_model OR o_os_version IS DISTINCT FROM n_os_version))::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT geo_device_id AS id, region AS o_region, country AS o_country, device_model AS o_device_model, os_version AS o_os_version, true AS io FROM geo_devices_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT geo_device_id AS id, region AS n_region, country AS n_country, device_model AS n_device_model, os_version AS n_os_version, true AS inw FROM geo_devices_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'advertisers' AS source, 'vertical' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_vertical IS DISTINCT FROM n_vertical)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT advertiser_id AS id, vertical AS o_vertical, campaign_type AS o_campaign_type, true AS io FROM advertisers_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT advertiser_id AS id, vertical AS n_vertical, campaign_type AS n_campaign_type, true AS inw FROM advertisers_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'advertisers' AS source, 'campaign_type' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND o_campaign_type IS DISTINCT FROM n_campaign_type)::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT advertiser_id AS id, vertical AS o_vertical, campaign_type AS o_campaign_type, true AS io FROM advertisers_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT advertiser_id AS id, vertical AS n_vertical, campaign_type AS n_campaign_type, true AS inw FROM advertisers_s WHERE valid_until IS NULL) n USING (id)
UNION ALL
SELECT 'advertisers' AS source, 'any' AS attribute,
  count(*) FILTER (WHERE io AND inw)::BIGINT AS ids_both,
  count(*) FILTER (WHERE io AND inw AND (o_vertical IS DISTINCT FROM n_vertical OR o_campaign_type IS DISTINCT FROM n_campaign_type))::BIGINT AS changed,
  count(*) FILTER (WHERE io AND inw IS NULL)::BIGINT AS only_old,
  count(*) FILTER (WHERE inw AND io IS NULL)::BIGINT AS only_new
FROM (SELECT advertiser_id AS id, vertical AS o_vertical, campaign_type AS o_campaign_type, true AS io FROM advertisers_s WHERE valid_from < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND (valid_until IS NULL OR valid_until >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) o
FULL JOIN (SELECT advertiser_id AS id, vertical AS n_vertical, campaign_type AS n_campaign_type, true AS inw FROM advertisers_s WHERE valid_until IS NULL) n USING (id)
)
SELECT source, attribute, ids_both, changed, CASE WHEN ids_both = 0 THEN NULL ELSE changed / ids_both END AS changed_share, only_old, only_new FROM dr
