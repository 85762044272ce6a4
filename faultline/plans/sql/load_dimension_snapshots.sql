-- All label snapshots in one long table.
-- DuckDB over the input tables registered as views under their own names.
SELECT 'apps' AS source, app_id AS id, 'category' AS attribute, category AS label, valid_from, valid_to FROM apps
UNION ALL
SELECT 'apps' AS source, app_id AS id, 'publisher_tier' AS attribute, publisher_tier AS label, valid_from, valid_to FROM apps
UNION ALL
SELECT 'geo_devices' AS source, geo_device_id AS id, 'region' AS attribute, region AS label, valid_from, valid_to FROM geo_devices
UNION ALL
SELECT 'geo_devices' AS source, geo_device_id AS id, 'country' AS attribute, country AS label, valid_from, valid_to FROM geo_devices
UNION ALL
SELECT 'geo_devices' AS source, geo_device_id AS id, 'device_model' AS attribute, device_model AS label, valid_from, valid_to FROM geo_devices
UNION ALL
SELECT 'geo_devices' AS source, geo_device_id AS id, 'os_version' AS attribute, os_version AS label, valid_from, valid_to FROM geo_devices
UNION ALL
SELECT 'advertisers' AS source, advertiser_id AS id, 'vertical' AS attribute, vertical AS label, valid_from, valid_to FROM advertisers
UNION ALL
SELECT 'advertisers' AS source, advertiser_id AS id, 'campaign_type' AS attribute, campaign_type AS label, valid_from, valid_to FROM advertisers
