-- Video against rewarded formats: volumes, separate and joint eCPM, net revenue per day.
-- DuckDB over the input tables registered as views under their own names.
WITH g AS (
  SELECT ad_format AS grp,
         coalesce(sum(is_impression) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-07-06' AND DATE '2026-07-08'), 0)::DOUBLE AS i0, coalesce(sum(is_impression) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-07-09' AND DATE '2026-07-10'), 0)::DOUBLE AS i1,
         coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-07-06' AND DATE '2026-07-08'), 0) AS v0, coalesce(sum(revenue) FILTER (WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-07-09' AND DATE '2026-07-10'), 0) AS v1
  FROM ad_events WHERE ad_format IN ('video', 'rewarded') AND (CAST(event_time AS DATE) BETWEEN DATE '2026-07-06' AND DATE '2026-07-08' OR CAST(event_time AS DATE) BETWEEN DATE '2026-07-09' AND DATE '2026-07-10') GROUP BY ALL
),
u AS (SELECT * FROM g UNION ALL SELECT 'both', sum(i0), sum(i1), sum(v0), sum(v1) FROM g)
SELECT grp, i0 / 3.0 AS base_imps, i1 / 2.0 AS test_imps,
       CASE WHEN i0 = 0 THEN NULL ELSE 1000 * v0 / i0 END AS base_ecpm, CASE WHEN i1 = 0 THEN NULL ELSE 1000 * v1 / i1 END AS test_ecpm,
       v1 / 2.0 - v0 / 3.0 AS revenue_change_per_day
FROM u
