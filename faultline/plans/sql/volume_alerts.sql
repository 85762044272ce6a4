-- Days whose request count departs from the median of the same day type.
-- DuckDB over the input tables registered as views under their own names.
WITH daily AS (SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS requests FROM ad_events GROUP BY ALL),
typed AS (SELECT *, isodow(day) <= 5 AS wd FROM daily),
med AS (SELECT wd, median(requests) AS m FROM typed GROUP BY wd),
mad AS (SELECT t.wd, 1.4826 * median(abs(t.requests - med.m)) AS mad FROM typed t JOIN med USING (wd) GROUP BY t.wd),
vs AS (
  SELECT t.day, t.requests, round_even(med.m, 0) AS baseline, mad.mad
  FROM typed t JOIN med USING (wd) JOIN mad USING (wd)
),
va AS (
  SELECT day, requests, baseline::DOUBLE AS baseline,
         round_even(100 * (requests / baseline - 1), 2) AS deviation_pct,
         round_even((requests - baseline) / (mad + 1e-9), 2) AS z
  FROM vs
),
vol AS (
  SELECT *, CASE WHEN abs(z) >= 10 THEN 'P1' WHEN abs(z) >= 6 THEN 'P2' ELSE 'P3' END AS severity
  FROM va WHERE abs(z) > 6
)
SELECT day, requests, baseline, deviation_pct, z, severity FROM vol
