"""Forecast-band detection on daily series, with the checks around it.

Each (segment, metric) daily series gets a stiff straight-line trend times a
multiplicative weekday pattern, and a band from the robust spread of its
week-over-week changes.  A point outside the band is an anomaly.  The fit is a set
of grouped aggregates per series (``regr_slope``, ``median``), so thousands of
series fit in one Spark job; no series is ever gathered on the driver.

Trend and weekday ratios are deliberately rigid: with five weekly cycles a
flexible model absorbs a step change into its trend and the anomaly vanishes.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import ratio
from faultline.schemas import TOTAL_DIMENSION, TOTAL_VALUE
from faultline.session import cut_lineage

SERIES_METRICS = ["revenue", "requests", "fill_rate", "render_rate", "ctr", "ecpm"]
SERIES_KEY = ["dim_name", "dim_value", "metric"]

# Two-sided normal quantiles for the band widths in use.
_Z = {0.9: 1.6449, 0.95: 1.96, 0.99: 2.5758, 0.999: 3.2905}


#: Segments that keep their rate when ids are relabelled: the rate belongs to the label.
LABEL_RATES = {"fill_rate": ["publisher_tier"], "render_rate": ["publisher_tier"], "price": ["country", "region"]}


def comparable_history(restated: DataFrame, as_of: DataFrame) -> DataFrame:
    """Past daily measures as today's labels would have shown them.

    Traffic belongs to an id and keeps its size under a new label, so requests
    come from ``restated``, history under today's labels.  Some rates belong to
    the label instead: an app moved to another tier fills like that tier, a device
    moved to another country is paid like that country.  For the dimensions in
    ``LABEL_RATES`` they come from ``as_of``, history under the labels of its
    time.  Fills, impressions and revenue follow from the two, so a relabelling
    alone moves no series.
    """
    key = ["day", "dim_name", "dim_value"]

    def rates(daily: DataFrame, prefix: str) -> DataFrame:
        pairs = {"fill_rate": ("fills", "requests"), "render_rate": ("impressions", "fills"), "price": ("revenue", "impressions")}
        return daily.select(*key, *[ratio(*pair).alias(prefix + name) for name, pair in pairs.items()])

    both = restated.join(rates(restated, "now_"), key).join(rates(as_of, "then_"), key, "left")

    def rate(name: str) -> Column:
        now = F.col(f"now_{name}")
        return F.when(F.col("dim_name").isin(LABEL_RATES[name]), F.coalesce(f"then_{name}", now)).otherwise(now)

    fills = F.coalesce(F.col("requests") * rate("fill_rate"), F.lit(0.0))
    shown = F.coalesce(F.col("fills") * rate("render_rate"), F.lit(0.0))
    clicks = F.coalesce(shown * ratio("clicks", "impressions"), F.lit(0.0))
    return (
        both.withColumn("fills", fills)
        .withColumns({"impressions": shown, "clicks": clicks})
        .withColumn("revenue", F.coalesce(F.col("impressions") * rate("price"), F.lit(0.0)))
        .select(*restated.columns)
    )


def build_series(metrics_daily: DataFrame) -> DataFrame:
    """One row per (day, segment, metric) with y the metric's value; NULL ratios
    are left out and missing days are not filled."""
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y")) for m in SERIES_METRICS]
    return (
        metrics_daily.select("day", "dim_name", "dim_value", F.inline(F.array(*items)))
        .where(F.col("y").isNotNull())
        .select("day", "dim_name", "dim_value", "metric", "y")
    )


def _day_no(day: str = "day") -> Column:
    return F.datediff(F.col(day), F.lit(dt.date(1970, 1, 5)))


def trailing_weekday_median(series: DataFrame, weeks: int = 3) -> DataFrame:
    """Expected value of each point as the median of the same weekday in the
    previous ``weeks`` weeks that have a row; gap_pct against it."""
    w = (
        Window.partitionBy(*SERIES_KEY, F.weekday("day"))
        .orderBy(_day_no())
        .rangeBetween(-7 * weeks, -7)
    )
    hist = series.select("*", F.percentile("y", 0.5).over(w).alias("expected"), F.count("y").over(w).alias("_n"))
    return hist.select(
        "day", *SERIES_KEY, "y",
        "expected",
        F.col("_n").cast("int").alias("n_weeks"),
        (F.lit(100.0) * (F.try_divide(F.col("y"), F.col("expected")) - F.lit(1.0))).alias("gap_pct"),
    )


def forecast_band(series: DataFrame, fit: Column | None = None, width: float = 0.99, min_changes: int = 7) -> DataFrame:
    """Per series: yhat = trend x weekday ratio, with a ``width`` band.

    * weekday ratio, first pass: median of y / mean(y) per weekday over the
      fit days; the trend is the OLS line of the de-seasonalised y on the day
      number, so the weekend pattern does not tilt it;
    * weekday ratio, final: median of y / trend per weekday;
    * noise: the robust spread (1.4826 x MAD) of week-over-week relative
      changes on fit days, divided by sqrt(2) -- a difference of two noisy
      days -- so it does not shrink with how closely the model fits itself;
    * band: yhat x (1 +- t x noise x spread), a prediction interval.  ``spread``
      adds the errors of the fitted line, which grow away from the fit days, and
      of the weekday median.  ``t`` is the normal quantile, widened because the
      noise is itself estimated from few changes.  Series with less than
      ``min_changes`` week-over-week changes, or none that differ, get no band.

    ``fit`` is a predicate on ``day`` choosing the training days (default all).
    Every step is a grouped aggregate or join per series.
    """
    z = _Z.get(width)
    if z is None:
        raise ValueError(f"unsupported band width {width}; choose one of {sorted(_Z)}")
    fit = F.lit(True) if fit is None else fit
    s = series.withColumn("_x", _day_no().cast("double")).withColumn("_fit", fit).withColumn("_wd", F.weekday("day"))
    train = s.where("_fit")
    level = train.groupBy(*SERIES_KEY).agg(F.avg("y").alias("_mean"))
    first = (
        train.join(level, SERIES_KEY)
        .groupBy(*SERIES_KEY, "_wd")
        .agg(F.median(F.try_divide(F.col("y"), F.col("_mean"))).alias("_r0"))
    )
    deseason = train.join(first, SERIES_KEY + ["_wd"]).withColumn("_yd", F.try_divide(F.col("y"), F.col("_r0")))
    line = deseason.groupBy(*SERIES_KEY).agg(
        F.regr_slope("_yd", "_x").alias("_slope"), F.regr_intercept("_yd", "_x").alias("_icpt"), F.avg("_yd").alias("_dmean"),
        F.count("_yd").alias("_n"), F.avg("_x").alias("_xmean"), F.regr_sxx("_yd", "_x").alias("_sxx"),
    )
    s = s.join(line, SERIES_KEY, "left").withColumn(
        "_trend", F.when(F.col("_slope").isNotNull(), F.col("_icpt") + F.col("_slope") * F.col("_x")).otherwise(F.col("_dmean"))
    )
    ratios = s.where("_fit").groupBy(*SERIES_KEY, "_wd").agg(F.median(F.try_divide(F.col("y"), F.col("_trend"))).alias("_ratio"))
    s = s.join(ratios, SERIES_KEY + ["_wd"], "left").withColumn("yhat", F.col("_trend") * F.coalesce(F.col("_ratio"), F.lit(1.0)))
    prev = series.where(fit).select(*SERIES_KEY, F.date_add("day", 7).alias("day"), F.col("y").alias("_prev"))
    wow = (
        series.where(fit)
        .join(prev, SERIES_KEY + ["day"])
        .select(*SERIES_KEY, (F.try_divide(F.col("y"), F.col("_prev")) - F.lit(1.0)).alias("_chg"))
    )
    centre = wow.groupBy(*SERIES_KEY).agg(F.median("_chg").alias("_cm"))
    noise = (
        wow.join(centre, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            (F.lit(1.4826 / 2 ** 0.5) * F.median(F.abs(F.col("_chg") - F.col("_cm")))).alias("_s"),
            F.count("_chg").alias("_m"),
        )
        .where((F.col("_m") >= min_changes) & (F.col("_s") > 0))
    )
    s = s.join(noise, SERIES_KEY, "left")
    # A median's variance is pi/2 times that of a mean; the MAD is 37% efficient.
    line_error = 1 / F.col("_n") + F.try_divide(F.pow(F.col("_x") - F.col("_xmean"), F.lit(2)), F.col("_sxx"))
    spread = F.sqrt(1 + line_error + F.lit(7 * math.pi / 2) / F.col("_n"))
    t = z + F.lit((z ** 3 + z) / 4) / (0.37 * F.col("_m"))
    half = F.abs(F.col("yhat")) * t * F.col("_s") * spread
    return s.select(
        "day", *SERIES_KEY, "y", "yhat",
        (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"),
    )


def score_forecast(band: DataFrame, run_id: str, fitted_at: dt.datetime) -> DataFrame:
    """residual = y - yhat; z = residual / (yhat_upper - yhat) so deviations of
    series on any scale rank together; anomaly when y leaves the band
    (never where there is none)."""
    residual = F.col("y") - F.col("yhat")
    return band.select(
        "day", *SERIES_KEY, "y", "yhat", "yhat_lower", "yhat_upper",
        residual.alias("residual"),
        F.try_divide(residual, F.col("yhat_upper") - F.col("yhat")).alias("z"),
        F.coalesce((F.col("y") < F.col("yhat_lower")) | (F.col("y") > F.col("yhat_upper")), F.lit(False)).cast("tinyint").alias("is_anomaly"),
        F.lit(run_id).alias("model_run_id"),
        F.lit(fitted_at).cast("timestamp").alias("fitted_at"),
    )


def revenue_at_risk(scored: DataFrame, daily: DataFrame) -> DataFrame:
    """Adds the segment-day's measures and the gap converted to revenue.

    A rate gap is priced at the segment's own volume and downstream value:
    a fill-rate gap loses requests x gap fills worth revenue / fills each.
    ``daily`` is the daily marginal table (day, dim_name, dim_value, measures).
    """
    j = scored.join(daily.select("day", "dim_name", "dim_value", "requests", "fills", "impressions", "clicks", "revenue"), ["day", "dim_name", "dim_value"], "left")
    gap = F.col("y") - F.col("yhat")
    money = (
        F.when(F.col("metric") == "revenue", gap)
        .when(F.col("metric") == "requests", gap * ratio("revenue", "requests"))
        .when(F.col("metric") == "fill_rate", gap * F.col("requests") * ratio("revenue", "fills"))
        .when(F.col("metric") == "render_rate", gap * F.col("fills") * ratio("revenue", "impressions"))
        .when(F.col("metric") == "ctr", gap * F.col("impressions") * ratio("revenue", "clicks"))
        .when(F.col("metric") == "ecpm", gap * F.col("impressions") / 1000.0)
    )
    return j.withColumn("revenue_at_risk", money)


def gate_anomalies(scored: DataFrame, daily: DataFrame, min_requests: int = 5000, min_share: float = 0.005) -> DataFrame:
    """Anomalies with enough requests behind them and a revenue impact of at
    least ``min_share`` of the day's total revenue."""
    priced = revenue_at_risk(scored.where(F.col("is_anomaly") == 1), daily)
    totals = daily.where(F.col("dim_name") == TOTAL_DIMENSION).select("day", F.col("revenue").alias("day_revenue"))
    j = priced.join(totals, "day", "left")
    return j.where((F.col("requests") >= min_requests) & (F.abs(F.col("revenue_at_risk")) >= F.lit(min_share) * F.col("day_revenue"))).select(
        "day", *SERIES_KEY, "y", "yhat", "yhat_lower", "yhat_upper", "z", "requests", "revenue_at_risk", "day_revenue"
    )


def top_anomalies(scored: DataFrame, k: int = 10, day: dt.date | None = None) -> DataFrame:
    """Each day's anomalies ranked by abs(z) x abs(y - yhat); rank 1 is the one
    to investigate.  ``day`` restricts to one day."""
    a = scored.where(F.col("is_anomaly") == 1)
    if day is not None:
        a = a.where(F.col("day") == F.lit(day))
    score = F.abs(F.col("z")) * F.abs(F.col("y") - F.col("yhat"))
    w = Window.partitionBy("day").orderBy(score.desc(), *SERIES_KEY)
    ranked = a.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), *SERIES_KEY, "y", "yhat", "z", (F.col("y") - F.col("yhat")).alias("gap"), score.alias("priority"))


def segment_hierarchy(geo_current: DataFrame, segments: DataFrame) -> DataFrame:
    """child -> parent pairs: each country to its region (from the label table),
    every other segment to the TOTAL row."""
    country = geo_current.select(
        F.lit("country").alias("dim_name"), F.col("country").alias("dim_value"),
        F.lit("region").alias("parent_name"), F.col("region").alias("parent_value"),
    ).distinct()
    others = segments.where((F.col("dim_name") != "country") & (F.col("dim_name") != TOTAL_DIMENSION)).select(
        "dim_name", "dim_value", F.lit(TOTAL_DIMENSION).alias("parent_name"), F.lit(TOTAL_VALUE).alias("parent_value")
    ).distinct()
    return country.unionByName(others)


def suppress_inherited(scored: DataFrame, hierarchy: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Anomalies with their parent's deviation; ``inherited`` when the parent is
    anomalous the same day and metric, in the same direction, and the child's
    relative gap is within ``tolerance`` (relative) of the parent's -- the
    parent explains it and it is attached to the parent, not paged."""
    a = scored.where(F.col("is_anomaly") == 1)
    rel = F.try_divide(F.col("y") - F.col("yhat"), F.abs(F.col("yhat")))
    child = a.select("day", *SERIES_KEY, "z", rel.alias("rel_gap")).join(hierarchy, ["dim_name", "dim_value"], "left")
    parent = scored.select(
        "day", F.col("dim_name").alias("parent_name"), F.col("dim_value").alias("parent_value"), "metric",
        F.col("is_anomaly").alias("parent_anomaly"), rel.alias("parent_rel_gap"),
    )
    j = child.join(parent, ["day", "parent_name", "parent_value", "metric"], "left")
    same_dir = F.signum(F.col("rel_gap")) == F.signum(F.col("parent_rel_gap"))
    close = F.abs(F.col("rel_gap") - F.col("parent_rel_gap")) <= F.lit(tolerance) * F.abs(F.col("parent_rel_gap"))
    inherited = F.coalesce((F.col("parent_anomaly") == 1) & same_dir & close, F.lit(False))
    return j.select("day", *SERIES_KEY, "z", "rel_gap", "parent_name", "parent_value", "parent_rel_gap", inherited.alias("inherited"))


def seasonality_ruleout(band: DataFrame, min_change_pct: float = 10.0) -> DataFrame:
    """Large day-over-day or week-over-week moves that still sit inside the
    band: alarms a raw comparison would raise and the forecast clears.

    Previous values are looked up by calendar date, so a missing day gives NULL.
    """
    prev = band.select(*SERIES_KEY, F.date_add("day", 1).alias("day"), F.col("y").alias("_y1"))
    week = band.select(*SERIES_KEY, F.date_add("day", 7).alias("day"), F.col("y").alias("_y7"))
    j = band.join(prev, SERIES_KEY + ["day"], "left").join(week, SERIES_KEY + ["day"], "left")
    dod = F.lit(100.0) * (F.try_divide(F.col("y"), F.col("_y1")) - F.lit(1.0))
    wow = F.lit(100.0) * (F.try_divide(F.col("y"), F.col("_y7")) - F.lit(1.0))
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    big = (F.abs(dod) >= min_change_pct) | (F.abs(wow) >= min_change_pct)
    return j.where(inside & F.coalesce(big, F.lit(False))).select(
        "day", *SERIES_KEY, "y", "yhat", "yhat_lower", "yhat_upper", dod.alias("dod_pct"), wow.alias("wow_pct")
    )


def cross_check_alerts(scored: DataFrame, medians: DataFrame, min_gap_pct: float = 5.0) -> DataFrame:
    """Forecast anomalies beside the trailing same-weekday median.  An alert
    whose median gap is small or points the other way is 'downgraded' and the
    disagreement is reported; otherwise it is 'confirmed'."""
    a = scored.where(F.col("is_anomaly") == 1)
    m = medians.select("day", *SERIES_KEY, F.col("expected").alias("median_expected"), F.col("gap_pct").alias("median_gap_pct"), "n_weeks")
    j = a.join(m, ["day"] + SERIES_KEY, "left")
    fc_gap = F.lit(100.0) * (F.try_divide(F.col("y"), F.col("yhat")) - F.lit(1.0))
    agree = (F.signum(fc_gap) == F.signum(F.col("median_gap_pct"))) & (F.abs(F.col("median_gap_pct")) >= min_gap_pct)
    return j.select(
        "day", *SERIES_KEY, "y", "yhat", "z", fc_gap.alias("forecast_gap_pct"), "median_expected", "median_gap_pct", "n_weeks",
        F.when(F.coalesce(agree, F.lit(False)), "confirmed").otherwise("downgraded").alias("status"),
    )


def rank_alerts(gated: DataFrame, inherited: DataFrame, checked: DataFrame) -> DataFrame:
    """Alerts that no parent explains, ranked within each day.

    An anomaly is absorbed if it is inherited from a parent that passed the
    gates too; the parent, or whatever absorbed the parent, counts it.
    Downgraded alerts rank last, the others by abs(z) x abs(impact).  The first
    of a day fires unless it is downgraded.
    """
    key = ["day", *SERIES_KEY]
    rows = gated.join(inherited.where("inherited").select(*key, "parent_name", "parent_value"), key, "left")
    rows = cut_lineage(rows.join(checked.select(*key, F.col("status").alias("verdict")), key, "left"))
    parent = rows.select(
        "day",
        "metric",
        F.col("dim_name").alias("parent_name"),
        F.col("dim_value").alias("parent_value"),
        F.struct(F.col("parent_name").alias("name"), F.col("parent_value").alias("value")).alias("above"),
        F.lit(True).alias("gated"),
    )
    up = ["day", "metric", "parent_name", "parent_value"]
    placed = rows.join(parent, up, "left")
    # A segment is at most two steps below the total: country, region, all.
    top = parent.select("day", "metric", F.struct(F.col("parent_name").alias("name"), F.col("parent_value").alias("value")).alias("above"), F.lit(True).alias("above_gated"))
    placed = placed.join(top, ["day", "metric", "above"], "left")
    absorber = F.when(F.col("above_gated"), F.col("above")).when(
        F.col("gated"), F.struct(F.col("parent_name").alias("name"), F.col("parent_value").alias("value"))
    )
    absorbed = (
        placed.where("gated")
        .groupBy("day", "metric", absorber["name"].alias("dim_name"), absorber["value"].alias("dim_value"))
        .agg(F.count("*").alias("absorbed"))
    )
    down = F.col("verdict") == "downgraded"
    score = F.abs("z") * F.abs("impact_usd")
    order = Window.partitionBy("day").orderBy(down, score.desc_nulls_last(), "dim_name", "dim_value", "metric")
    return (
        placed.where("gated IS NULL")
        .join(absorbed, key, "left")
        .withColumn("impact_usd", F.col("revenue_at_risk"))
        .withColumn("alert_rank", F.row_number().over(order))
        .select(
            *key, "y", "yhat", "z", "impact_usd", "verdict",
            F.coalesce("absorbed", F.lit(0)).cast("long").alias("absorbed"),
            "alert_rank",
            ((F.col("alert_rank") == 1) & ~down).alias("fires"),
        )
    )


def trigger_messages(alerts: DataFrame) -> DataFrame:
    """One message per firing alert, with an id that is the same on every run."""
    name = F.concat_ws("|", F.date_format("day", "yyyy-MM-dd"), *SERIES_KEY)
    payload = F.to_json(F.struct("day", *SERIES_KEY, "y", "yhat", "z", "impact_usd"))
    return alerts.where("fires").select(F.sha2(name, 256).alias("trigger_id"), "day", payload.alias("payload"))
