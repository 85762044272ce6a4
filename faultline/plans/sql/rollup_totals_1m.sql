-- Per-minute totals over all traffic.
-- DuckDB over the input tables registered as views under their own names.
SELECT date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS requests, sum(is_filled)::BIGINT AS fills, sum(is_impression)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks, sum(revenue) AS revenue FROM ad_events GROUP BY ALL
