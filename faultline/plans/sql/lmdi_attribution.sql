-- Each test day's revenue change against the base window's mean day, split over four factors.
-- DuckDB over the input tables registered as views under their own names.
WITH d AS (
  SELECT CAST(event_time AS DATE) AS day, count(*)::DOUBLE AS q, sum(is_filled)::DOUBLE AS f, sum(is_impression)::DOUBLE AS i, sum(revenue) AS v
  FROM ad_events WHERE CAST(event_time AS DATE) BETWEEN DATE '2026-06-09' AND DATE '2026-06-11' OR CAST(event_time AS DATE) BETWEEN DATE '2026-06-16' AND DATE '2026-06-18' GROUP BY ALL
),
b AS (SELECT sum(q) / 3.0 AS r0, sum(f) / sum(q) AS f0, sum(i) / sum(f) AS e0, sum(v) / sum(i) AS p0
      FROM d WHERE day BETWEEN DATE '2026-06-09' AND DATE '2026-06-11'),
t AS (SELECT d.day, d.q AS r1, d.f / d.q AS f1, CASE WHEN d.f = 0 THEN NULL ELSE d.i / d.f END AS e1, CASE WHEN d.i = 0 THEN NULL ELSE d.v / d.i END AS p1,
             d.v AS v1, b.*, b.r0 * b.f0 * b.e0 * b.p0 AS v0
      FROM d, b WHERE d.day BETWEEN DATE '2026-06-16' AND DATE '2026-06-18')
SELECT day, 'requests' AS factor, r0 AS base, r1 AS test, CASE WHEN r0 > 0 AND r1 > 0 AND v0 > 0 AND v1 > 0 THEN (CASE WHEN v1 = v0 THEN v1 ELSE (v1 - v0) / ln(v1 / v0) END) * ln(r1 / r0) END AS contribution FROM t
UNION ALL
SELECT day, 'fill_rate' AS factor, f0 AS base, f1 AS test, CASE WHEN f0 > 0 AND f1 > 0 AND v0 > 0 AND v1 > 0 THEN (CASE WHEN v1 = v0 THEN v1 ELSE (v1 - v0) / ln(v1 / v0) END) * ln(f1 / f0) END AS contribution FROM t
UNION ALL
SELECT day, 'render_rate' AS factor, e0 AS base, e1 AS test, CASE WHEN e0 > 0 AND e1 > 0 AND v0 > 0 AND v1 > 0 THEN (CASE WHEN v1 = v0 THEN v1 ELSE (v1 - v0) / ln(v1 / v0) END) * ln(e1 / e0) END AS contribution FROM t
UNION ALL
SELECT day, 'price' AS factor, p0 AS base, p1 AS test, CASE WHEN p0 > 0 AND p1 > 0 AND v0 > 0 AND v1 > 0 THEN (CASE WHEN v1 = v0 THEN v1 ELSE (v1 - v0) / ln(v1 / v0) END) * ln(p1 / p0) END AS contribution FROM t
