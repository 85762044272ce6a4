"""Detectors: turn expected-value tables and daily counts into scored breaches.

* Fill and render rates: an overdispersed binomial test against the book
  expectation, ``z = (obs - p) / (phi * sqrt(p (1 - p) / n) + 1e-12)``, so the
  threshold calibrates itself to the segment's volume.
* Price: the relative gap to the book expectation over a fixed noise floor,
  ``z = (revenue / revenue_expected - 1) / sigma``.
* Volume: a robust score of daily requests against the median and MAD of the
  same day type; it catches ingestion gaps that no rate can show.

All inputs here are small aggregated tables (one row per day and segment).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import is_weekday, metric_terms, ratio, round_even, severity
from faultline.schemas import TOTAL_DIMENSION

FILL_SOURCE = "jun_fillbook_tier_x_format"
PRICE_SOURCE = "jun_pricebook_country_x_format"
VOLUME_SOURCE = "median_mad_same_daytype"

SCORE_COLUMNS = ["day", "dimension", "value", "metric", "p", "obs", "z", "impact", "baseline_source"]

ALERT_COLUMNS = [
    "day",
    "scope",
    "dimension",
    "segment",
    "metric",
    "baseline",
    "observed",
    "deviation_pct",
    "z",
    "severity",
    "revenue_impact_usd",
    "baseline_source",
]


def binomial_z(obs: Column, p: Column, n: Column, phi: float) -> Column:
    """(obs - p) / (phi * sqrt(p (1 - p) / n) + 1e-12); NULL when an input is NULL, n is 0
    or p is no rate between 0 and 1."""
    return F.try_divide(obs - p, F.lit(phi) * F.sqrt(F.when(p.between(0, 1), F.try_divide(p * (F.lit(1.0) - p), n))) + F.lit(1e-12))


def rate_scores(
    expected_fills: DataFrame, min_requests: int = 5000, phi: float = 1.6, source: str = FILL_SOURCE
) -> DataFrame:
    """Unfiltered fill_rate and render_rate scores of every row with enough requests.

    fill_rate: p = fills_expected / requests, obs = fills / requests, n = requests,
    impact = (fills - fills_expected) x impressions / fills x revenue / impressions,
    NULL without impressions: nothing was earned that could price the gap.
    render_rate: p = imps_expected / fills_expected, obs = impressions / fills,
    n = fills, impact = (impressions - fills x p) x revenue / impressions.
    """
    base = expected_fills.where(F.col("requests") >= min_requests)
    fill = base.select(
        "day",
        "dimension",
        "value",
        F.lit("fill_rate").alias("metric"),
        ratio("fills_expected", "requests").alias("p"),
        ratio("fills", "requests").alias("obs"),
        F.col("requests").cast("double").alias("n"),
        ((F.col("fills") - F.col("fills_expected")) * ratio("impressions", "fills") * ratio("revenue", "impressions")).alias(
            "impact"
        ),
    )
    p_render = ratio("imps_expected", "fills_expected")
    render = base.select(
        "day",
        "dimension",
        "value",
        F.lit("render_rate").alias("metric"),
        p_render.alias("p"),
        ratio("impressions", "fills").alias("obs"),
        F.col("fills").cast("double").alias("n"),
        ((F.col("impressions") - F.col("fills") * p_render) * ratio("revenue", "impressions")).alias("impact"),
    )
    return (
        fill.unionByName(render)
        .withColumn("z", binomial_z(F.col("obs"), F.col("p"), F.col("n"), phi))
        .withColumn("baseline_source", F.lit(source))
        .select(*SCORE_COLUMNS)
    )


def price_scores(
    expected_revenue: DataFrame, min_impressions: int = 2000, sigma: float = 0.005, source: str = PRICE_SOURCE
) -> DataFrame:
    """Unfiltered eCPM scores: p and obs are expected and observed eCPM,
    z = (revenue / revenue_expected - 1) / sigma, impact = revenue - revenue_expected."""
    return expected_revenue.where(F.col("impressions") >= min_impressions).select(
        "day",
        "dimension",
        "value",
        F.lit("ecpm").alias("metric"),
        ratio(F.col("revenue_expected") * 1000.0, "impressions").alias("p"),
        ratio(F.col("revenue") * 1000.0, "impressions").alias("obs"),
        F.try_divide(ratio("revenue", "revenue_expected") - F.lit(1.0), F.lit(sigma)).alias("z"),
        (F.col("revenue") - F.col("revenue_expected")).alias("impact"),
        F.lit(source).alias("baseline_source"),
    )


def grade_alerts(scores: DataFrame, z_min: float = 8.0, p1: float = 15.0, p2: float = 8.0) -> DataFrame:
    """Keep scores with unrounded abs(z) > z_min and format them as alerts.

    baseline and observed rounded to 6 places; deviation_pct, z and impact to 2
    (half to even); severity from the rounded z; scope 'total' for the TOTAL row.
    """
    z_r = round_even("z", 2)
    return scores.where(F.abs(F.col("z")) > z_min).select(
        "day",
        F.when(F.col("dimension") == TOTAL_DIMENSION, "total").otherwise("segment").alias("scope"),
        "dimension",
        F.col("value").alias("segment"),
        "metric",
        round_even("p", 6).alias("baseline"),
        round_even("obs", 6).alias("observed"),
        round_even(F.lit(100.0) * (ratio("obs", "p") - F.lit(1.0)), 2).alias("deviation_pct"),
        z_r.alias("z"),
        severity(F.abs(z_r), p1, p2).alias("severity"),
        round_even("impact", 2).alias("revenue_impact_usd"),
        "baseline_source",
    )


def score_alerts(
    expected_fills: DataFrame,
    expected_revenue: DataFrame,
    *,
    min_requests: int = 5000,
    min_impressions: int = 2000,
    phi: float = 1.6,
    sigma: float = 0.005,
    z_min: float = 8.0,
) -> DataFrame:
    """Fill, render and eCPM breaches of every day and segment (both scopes)."""
    scores = rate_scores(expected_fills, min_requests, phi).unionByName(
        price_scores(expected_revenue, min_impressions, sigma)
    )
    return grade_alerts(scores, z_min)


def daily_requests(events: DataFrame) -> DataFrame:
    """Rows per UTC day (duplicates count); days without rows do not exist."""
    return events.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("requests"))


def daytype_baseline(daily: DataFrame) -> DataFrame:
    """Median and scaled MAD of daily requests per day type (``_wd``: Monday to
    Friday or not), over all days of the type: columns _wd, _m, _mad."""
    typed = daily.withColumn("_wd", is_weekday("day"))
    med = typed.groupBy("_wd").agg(F.median("requests").alias("_m"))
    mad = typed.join(med, "_wd").groupBy("_wd").agg(
        F.first("_m").alias("_m"), (F.lit(1.4826) * F.median(F.abs(F.col("requests") - F.col("_m")))).alias("_mad")
    )
    return mad


def volume_alerts(daily: DataFrame, z_min: float = 6.0, p1: float = 10.0, p2: float = 6.0) -> DataFrame:
    """Days whose request count departs from the median of its day type.

    Per day type (Monday-Friday or weekend), over all its days including the
    scored one: m = median, mad = 1.4826 x median(abs(requests - m)).  baseline
    is m rounded to 0 places; deviation_pct and z use it and are rounded to 2;
    a day is kept when abs(rounded z) > z_min.  A day with no events has no
    row and is never flagged.
    """
    typed = daily.withColumn("_wd", is_weekday("day"))
    scored = typed.join(daytype_baseline(daily), "_wd").withColumn("baseline", F.bround("_m", 0))
    z = round_even(F.try_divide(F.col("requests") - F.col("baseline"), F.col("_mad") + F.lit(1e-9)), 2)
    return (
        scored.select(
            "day",
            F.col("requests").cast("long").alias("requests"),
            F.col("baseline").cast("double").alias("baseline"),
            round_even(F.lit(100.0) * (ratio("requests", "baseline") - F.lit(1.0)), 2).alias("deviation_pct"),
            z.alias("z"),
        )
        .where(F.abs(F.col("z")) > z_min)
        .withColumn("severity", severity(F.abs(F.col("z")), p1, p2))
    )


def ctr_alerts(
    expected_clicks: DataFrame, min_impressions: int = 2000, phi: float = 1.6, z_min: float = 8.0
) -> DataFrame:
    """Segment-days (TOTAL included) whose click-through rate breaks from the click book."""
    p = ratio("clicks_expected", "impressions")
    obs = ratio("clicks", "impressions")
    scored = expected_clicks.where(F.col("impressions") >= min_impressions).select(
        "day", "dimension", F.col("value").alias("segment"), "impressions", "clicks",
        p.alias("p"), obs.alias("obs"),
        binomial_z(obs, p, F.col("impressions").cast("double"), phi).alias("_z"),
    )
    z_r = round_even("_z", 2)
    return scored.where(F.abs(F.col("_z")) > z_min).select(
        "day", "dimension", "segment", "impressions", "clicks",
        round_even("p", 6).alias("baseline"), round_even("obs", 6).alias("observed"),
        z_r.alias("z"), F.when(F.abs(z_r) >= 15, "P1").otherwise("P2").alias("severity"),
    )


def array_median(arr: Column, n: Column | None = None) -> Column:
    """Median of a numeric array column (mean of the two middle values for an
    even size; NULL when empty).

    The array is sorted once: the one or two middle values are sliced out and
    averaged.  ``n`` may give the array's size from a cheaper column.
    """
    n = F.size(arr) if n is None else n
    start = F.floor((n - 1) / 2).cast("int") + 1
    length = (F.lit(2) - n % 2).cast("int")
    middle = F.slice(F.array_sort(arr), start, length)
    total = F.aggregate(middle, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / length)


def hourly_scores(rollup_1h: DataFrame, metric: str = "fill_rate", lookback_hours: int = 168, min_history: int = 24) -> DataFrame:
    """Score each segment-hour against its own trailing hours, with no mix correction.

    History is the segment's metric at hours in [hour - lookback, hour) with a
    positive denominator.  baseline = median(history), mad = 1.4826 x
    median(abs(history - baseline)), z = (observed - baseline) / (mad + 1e-9).
    Rows need ``min_history`` values.  The window holds at most ``lookback``
    values per row, whatever the traffic volume.
    """
    num, den = metric_terms(metric)
    vals = rollup_1h.where(den > 0).select(
        "dimension", "value", "hour", (num / den).alias("observed"), F.unix_seconds("hour").alias("_ts")
    )
    # The rollup is bounded by segments x hours whatever the traffic; hash it
    # by segment over every core so the window work is spread evenly.
    cores = rollup_1h.sparkSession.sparkContext.defaultParallelism
    vals = vals.repartition(max(cores, 1), "dimension", "value")
    w = Window.partitionBy("dimension", "value").orderBy("_ts").rangeBetween(-lookback_hours * 3600, -1)
    # The baseline is a window aggregate, so the deviations below use a plain
    # column rather than re-deriving the median for every history value.
    hist = vals.select(
        "*",
        F.collect_list("observed").over(w).alias("_hist"),
        F.percentile("observed", 0.5).over(w).alias("baseline"),
        F.count("observed").over(w).alias("history"),
    ).where(F.col("history") >= min_history)
    dev = F.transform(F.col("_hist"), lambda x: F.abs(x - F.col("baseline")))
    out = hist.withColumn("mad", F.lit(1.4826) * array_median(dev, F.col("history")))
    return out.select(
        "dimension",
        "value",
        "hour",
        F.lit(metric).alias("metric"),
        "observed",
        "baseline",
        "mad",
        ((F.col("observed") - F.col("baseline")) / (F.col("mad") + F.lit(1e-9))).alias("z"),
        F.col("history").cast("long").alias("history"),
    )


def volume_trend(daily: DataFrame, origin: str | dt.date, fit_start: str, fit_end: str) -> DataFrame:
    """Straight growth line of weekday requests, and each weekday's gap to it.

    x = days since ``origin``; ordinary least squares over the Monday-Friday
    days of fit_start..fit_end.  The fit runs as a window over the daily table
    (one row per day, so its size is bounded by the time span).
    """
    origin = F.lit(dt.date.fromisoformat(origin) if isinstance(origin, str) else origin)
    wd = daily.where(is_weekday("day")).withColumn("_x", F.datediff("day", origin).cast("double"))
    fit = wd["day"].between(F.lit(dt.date.fromisoformat(fit_start)), F.lit(dt.date.fromisoformat(fit_end)))
    y = F.col("requests").cast("double")
    everything = Window.partitionBy()
    with_fit = wd.withColumn("_fit", fit).select(
        "*",
        F.regr_slope(F.when(F.col("_fit"), y), F.when(F.col("_fit"), F.col("_x"))).over(everything).alias("_slope"),
        F.regr_intercept(F.when(F.col("_fit"), y), F.when(F.col("_fit"), F.col("_x"))).over(everything).alias("_icpt"),
    )
    gapped = with_fit.withColumn("expected", F.col("_icpt") + F.col("_slope") * F.col("_x")).withColumn(
        "gap", y - F.col("expected")
    )
    resid = gapped.select(
        "*",
        F.min(F.when(F.col("_fit"), F.col("gap"))).over(everything).alias("resid_min"),
        F.max(F.when(F.col("_fit"), F.col("gap"))).over(everything).alias("resid_max"),
    )
    return resid.select(
        "day",
        F.col("requests").cast("long").alias("requests"),
        "expected",
        "gap",
        (F.lit(100.0) * F.try_divide(F.col("gap"), F.col("expected"))).alias("gap_pct"),
        "resid_min",
        "resid_max",
        F.col("gap").between(F.col("resid_min"), F.col("resid_max")).alias("inside"),
    )


def segment_scores(expected_fills: DataFrame, expected_revenue: DataFrame, min_requests: int = 5000, min_impressions: int = 2000, phi: float = 1.6, sigma: float = 0.005) -> DataFrame:
    """Unfiltered segment-scope scores of all three metrics (no TOTAL rows)."""
    scores = rate_scores(expected_fills, min_requests, phi).unionByName(price_scores(expected_revenue, min_impressions, sigma))
    return scores.where(F.col("dimension") != TOTAL_DIMENSION)


def top_outperformers(scores: DataFrame, k: int = 5) -> DataFrame:
    """Per day and metric, the k segments with the largest positive z (ties by
    dimension, then segment)."""
    w = Window.partitionBy("day", "metric").orderBy(F.col("z").desc(), "dimension", "value")
    ranked = scores.where(F.col("z") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day",
        "metric",
        F.col("rank").cast("int").alias("rank"),
        "dimension",
        F.col("value").alias("segment"),
        round_even("z", 2).alias("z"),
        round_even(F.lit(100.0) * (ratio("obs", "p") - F.lit(1.0)), 2).alias("deviation_pct"),
    )


def model_gap_check(scores: DataFrame, z_gap: float = 3.0, min_days: int = 5) -> DataFrame:
    """Segments off expectation in the same direction on every scored day:
    a driver missing from the book, not an incident."""
    dev = round_even(F.lit(100.0) * (ratio("obs", "p") - F.lit(1.0)), 2)
    grouped = scores.groupBy("dimension", F.col("value").alias("segment"), "metric").agg(
        F.count("z").alias("days_scored"),
        F.count(F.when(F.col("z") < -z_gap, 1)).alias("days_low"),
        F.count(F.when(F.col("z") > z_gap, 1)).alias("days_high"),
        F.median(dev).alias("median_dev_pct"),
    )
    return grouped.where(
        (F.col("days_scored") >= min_days)
        & ((F.col("days_low") == F.col("days_scored")) | (F.col("days_high") == F.col("days_scored")))
    )
