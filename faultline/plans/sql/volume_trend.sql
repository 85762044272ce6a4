-- Weekday requests against an OLS growth line fitted on 2026-06-08..07-05 weekdays.
-- DuckDB over the input tables registered as views under their own names.
WITH daily AS (SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS requests FROM ad_events GROUP BY ALL),
wd AS (SELECT *, date_diff('day', DATE '2026-06-01', day)::DOUBLE AS x, day BETWEEN DATE '2026-06-08' AND DATE '2026-07-05' AS fitd FROM daily WHERE isodow(day) <= 5),
fit AS (SELECT regr_slope(requests, x) AS slope, regr_intercept(requests, x) AS icpt FROM wd WHERE fitd),
g AS (SELECT wd.day, wd.requests, fit.icpt + fit.slope * wd.x AS expected, wd.requests - (fit.icpt + fit.slope * wd.x) AS gap, wd.fitd FROM wd, fit),
r AS (SELECT min(gap) FILTER (WHERE fitd) AS resid_min, max(gap) FILTER (WHERE fitd) AS resid_max FROM g)
SELECT day, requests, expected, gap, CASE WHEN expected = 0 THEN NULL ELSE 100 * gap / expected END AS gap_pct, resid_min, resid_max,
       gap BETWEEN resid_min AND resid_max AS inside
FROM g, r
