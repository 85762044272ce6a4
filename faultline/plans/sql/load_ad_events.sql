-- The event store after one load: input rows with advertiser_id NULL read as '' and their month.
-- DuckDB over the input tables registered as views under their own names.
SELECT event_time, app_id, geo_device_id, coalesce(advertiser_id, '') AS advertiser_id, ad_format, is_filled, is_impression, is_click, revenue, strftime(event_time, '%Y%m') AS month FROM ad_events
