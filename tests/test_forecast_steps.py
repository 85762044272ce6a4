"""Forecast checks on planted, made-up series and hand-computed rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import forecast, rollups

CUT = dt.date(2026, 7, 6)
DAILY = "day date, dim_name string, dim_value string, requests double, fills double, impressions double, clicks double, revenue double"
SCORED = "day date, dim_name string, dim_value string, metric string, y double, yhat double, z double, is_anomaly int"


def measures(day, dim, value, requests, fill, price):
    """Nine in ten fills are shown, one in fifty of those is clicked."""
    shown = requests * fill * 0.9
    return day, dim, value, float(requests), requests * fill, shown, shown / 50, shown * price


def relabelled(spark, noise):
    """Small group S and large group L of ids swap labels at the cut.

    The country label sets the price, the tier label the fill rate; traffic stays
    with the ids.  Returns history under its own and under today's labels, and the
    days after the cut."""
    rules = {"country": (("ID", 0.7, 0.001), ("US", 0.7, 0.003)), "publisher_tier": (("T1", 0.9, 0.002), ("T3", 0.5, 0.002))}
    as_of, restated, recent = [], [], []
    for i in range(40):
        day = dt.date(2026, 6, 1) + dt.timedelta(days=i)
        small, large = 10_000 * noise(), 90_000 * noise()
        for dim, ((a, fill_a, price_a), (b, fill_b, price_b)) in rules.items():
            if day < CUT:
                as_of += [measures(day, dim, a, small, fill_a, price_a), measures(day, dim, b, large, fill_b, price_b)]
                restated += [measures(day, dim, b, small, fill_a, price_a), measures(day, dim, a, large, fill_b, price_b)]
            else:
                recent += [measures(day, dim, b, small, fill_b, price_b), measures(day, dim, a, large, fill_a, price_a)]
    return [spark.createDataFrame(rows, DAILY) for rows in (as_of, restated, recent)]


def test_relabelling_alone_raises_no_alarm(spark):
    draw = np.random.default_rng(1)
    as_of, restated, recent = relabelled(spark, lambda: 1 + draw.normal(0, 0.01))

    def alarms(past):
        series = forecast.build_series(rollups.with_rates(past.unionByName(recent)))
        # Made-up rates are exact; one part in a thousand keeps the band from closing.
        series = series.withColumn("y", F.col("y") * (1 + F.pmod(F.xxhash64("day", "dim_value", "metric"), F.lit(100)) / 1e5))
        band = forecast.forecast_band(series, F.col("day") < F.lit(CUT), width=0.999)
        found = forecast.score_forecast(band, "r", dt.datetime(2026, 7, 11)).where((F.col("is_anomaly") == 1) & (F.col("day") >= F.lit(CUT)))
        # A 99.9% band still lets a few clean points through, by a hair.
        return {r["metric"] for r in found.where("abs(y / yhat - 1) > 0.1").collect()}

    assert alarms(forecast.comparable_history(restated, as_of)) == set()
    assert {"ecpm", "fill_rate", "revenue"} <= alarms(restated) and "requests" in alarms(as_of)


def test_history_without_older_labels_keeps_its_rates(spark):
    day = dt.date(2026, 7, 1)
    restated = spark.createDataFrame([measures(day, "country", "new", 100, 0.5, 2.0), (day, "country", "dry", 10.0, 0.0, 0.0, 0.0, 0.0)], DAILY)
    found = {r["dim_value"]: r for r in forecast.comparable_history(restated, restated.limit(0)).collect()}
    assert found["new"]["revenue"] == pytest.approx(90.0) and found["dry"][4:] == (0.0, 0.0, 0.0, 0.0)


def scored(spark, rows):
    return spark.createDataFrame([(CUT, *row) for row in rows], SCORED).withColumns({"yhat_lower": F.col("yhat") * 0.95, "yhat_upper": F.col("yhat") * 1.05})


def test_gates_need_traffic_and_impact(spark):
    """A fill rate 0.1 too low on 10,000 requests at 0.01 a fill costs 10."""
    daily = spark.createDataFrame(
        [(CUT, "TOTAL", "all", 50_000.0, 0.0, 0.0, 0.0, 1_000.0), (CUT, "country", "DE", 10_000.0, 5_000.0, 5_000.0, 9.0, 50.0),
         (CUT, "country", "FR", 4_999.0, 2_500.0, 2_500.0, 9.0, 900.0), (CUT, "country", "US", 10_000.0, 5_000.0, 5_000.0, 9.0, 10.0)], DAILY)
    rows = scored(spark, [("country", c, "fill_rate", 0.5, 0.6, -4.0, 1) for c in ("DE", "FR", "US")] + [("TOTAL", "all", "revenue", 1000.0, 2000.0, -9.0, 0)])
    assert [(r["dim_value"], r["revenue_at_risk"]) for r in forecast.gate_anomalies(rows, daily).collect()] == [("DE", pytest.approx(-10.0))]


def test_top_anomalies_weigh_surprise_and_size(spark):
    rows = scored(spark, [("country", "DE", "revenue", 90.0, 100.0, -8.0, 1), ("country", "FR", "revenue", 60.0, 100.0, -3.0, 1),
                          ("country", "US", "revenue", 99.0, 100.0, -20.0, 1), ("country", "GB", "revenue", 0.0, 100.0, -50.0, 0)])
    found = forecast.top_anomalies(rows, k=2).orderBy("rank").collect()
    assert [(r["rank"], r["dim_value"], r["priority"]) for r in found] == [(1, "FR", 120.0), (2, "DE", 80.0)]


def test_children_are_explained_by_their_parent(spark):
    """EU is down 20%: DE with 25% follows it, FR with 50% does not, GB is up."""
    rows = scored(spark, [("region", "EU", "revenue", 80.0, 100.0, -5.0, 1)] + [("country", c, "revenue", y, 100.0, 1.0, 1) for c, y in (("DE", 75.0), ("FR", 50.0), ("GB", 120.0))])
    geo = spark.createDataFrame([(c, "EU") for c in ("DE", "FR", "GB")], "country string, region string")
    hierarchy = forecast.segment_hierarchy(geo, rows.select("dim_name", "dim_value"))
    found = {r["dim_value"]: (r["parent_value"], r["inherited"]) for r in forecast.suppress_inherited(rows, hierarchy).collect()}
    assert found == {"EU": ("all", False), "DE": ("EU", True), "FR": ("EU", False), "GB": ("EU", False)}


def test_medians_can_downgrade_an_alert(spark):
    rows = scored(spark, [("country", c, "revenue", 80.0, 100.0, -5.0, 1) for c in ("DE", "FR", "GB", "US")])
    medians = spark.createDataFrame([(CUT, "country", c, "revenue", 1.0, gap, 3) for c, gap in (("DE", -18.0), ("FR", -4.0), ("GB", 12.0))],
                                    "day date, dim_name string, dim_value string, metric string, expected double, gap_pct double, n_weeks int")
    found = {r["dim_value"]: r["status"] for r in forecast.cross_check_alerts(rows, medians).collect()}
    assert found == {"DE": "confirmed", "FR": "downgraded", "GB": "downgraded", "US": "downgraded"}


def test_large_moves_inside_the_band_are_ruled_out(spark):
    """A made-up Saturday dip of 30% is expected; the same dip on a Monday is not."""
    days = [(dt.date(2026, 7, 3), 100.0, 100.0), (dt.date(2026, 7, 4), 70.0, 71.0), (dt.date(2026, 7, 5), 71.0, 71.0), (CUT, 70.0, 100.0)]
    band = spark.createDataFrame([(d, "TOTAL", "all", "revenue", y, e, e * 0.95, e * 1.05) for d, y, e in days],
                                 "day date, dim_name string, dim_value string, metric string, y double, yhat double, yhat_lower double, yhat_upper double")
    found = forecast.seasonality_ruleout(band).collect()
    assert [(r["day"].day, r["dod_pct"], r["wow_pct"]) for r in found] == [(4, pytest.approx(-30.0), None)]
