-- The ten app ids whose fill rate fell most, weighted by test-window requests.
-- DuckDB over the input tables registered as views under their own names.
WITH s AS (
  SELECT app_id AS id,
         coalesce(sum(is_filled) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-09' AND DATE '2026-06-11' AND NOT (CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18')), 0)::DOUBLE AS n0,
         coalesce(count(*) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-09' AND DATE '2026-06-11' AND NOT (CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18')), 0)::DOUBLE AS d0,
         coalesce(sum(is_filled) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18'), 0)::DOUBLE AS n1,
         coalesce(count(*) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18'), 0)::DOUBLE AS d1
  FROM ad_events WHERE app_id IS NOT NULL AND app_id <> '' AND (CAST(event_time AS DATE) BETWEEN DATE '2026-06-09' AND DATE '2026-06-11' OR CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18')
  GROUP BY ALL
),
r AS (SELECT id, n0 / d0 AS r0, n1 / d1 AS r1, d1 AS test_den, (n1 / d1 - n0 / d0) * d1 AS score FROM s WHERE d0 > 0 AND d1 > 0)
SELECT (row_number() OVER (ORDER BY score, id))::INTEGER AS rank, id, r0, r1, test_den, score FROM r ORDER BY score, id LIMIT 10
