-- Factor contributions of each day's revenue against the median day of its day type.
-- DuckDB over the input tables registered as views under their own names.
WITH d AS (
  SELECT CAST(event_time AS DATE) AS day, count(*)::DOUBLE AS q, sum(is_filled)::DOUBLE AS f, sum(is_impression)::DOUBLE AS i, sum(revenue) AS v
  FROM ad_events GROUP BY ALL
),
x AS (SELECT day, isodow(day) <= 5 AS wd, q AS requests, f / q AS fill_rate, CASE WHEN f = 0 THEN NULL ELSE i / f END AS render_rate,
             CASE WHEN i = 0 THEN NULL ELSE v / i END AS price, v FROM d),
b AS (SELECT wd, median(requests) AS r0, median(fill_rate) AS f0, median(render_rate) AS e0, median(price) AS p0 FROM x GROUP BY wd),
j AS (SELECT x.*, b.r0, b.f0, b.e0, b.p0, b.r0 * b.f0 * b.e0 * b.p0 AS v0 FROM x JOIN b USING (wd))
SELECT day, 'requests' AS factor, r0 AS base, requests AS observed, CASE WHEN r0 > 0 AND requests > 0 AND v0 > 0 AND v > 0 THEN (CASE WHEN v = v0 THEN v ELSE (v - v0) / ln(v / v0) END) * ln(requests / r0) END AS contribution FROM j
UNION ALL
SELECT day, 'fill_rate' AS factor, f0 AS base, fill_rate AS observed, CASE WHEN f0 > 0 AND fill_rate > 0 AND v0 > 0 AND v > 0 THEN (CASE WHEN v = v0 THEN v ELSE (v - v0) / ln(v / v0) END) * ln(fill_rate / f0) END AS contribution FROM j
UNION ALL
SELECT day, 'render_rate' AS factor, e0 AS base, render_rate AS observed, CASE WHEN e0 > 0 AND render_rate > 0 AND v0 > 0 AND v > 0 THEN (CASE WHEN v = v0 THEN v ELSE (v - v0) / ln(v / v0) END) * ln(render_rate / e0) END AS contribution FROM j
UNION ALL
SELECT day, 'price' AS factor, p0 AS base, price AS observed, CASE WHEN p0 > 0 AND price > 0 AND v0 > 0 AND v > 0 THEN (CASE WHEN v = v0 THEN v ELSE (v - v0) / ln(v / v0) END) * ln(price / p0) END AS contribution FROM j
