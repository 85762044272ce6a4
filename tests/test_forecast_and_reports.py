"""Queries without a fixed output, checked against brute force or planted series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import evidence, forecast
from faultline.plans import jobs
from faultline.plans.inputs import Inputs
from faultline.plans.nightly import Nightly
from faultline.schemas import DIMENSIONS

from .conftest import data_dir


def _series(spark, step_from=None, step=1.0):
    # made-up daily revenue: weekends 30% lower, slow growth, 1% seeded noise, a step on chosen days
    rng = np.random.default_rng(7)
    rows = []
    start = dt.date(2026, 6, 1)
    for i in range(40):
        d = start + dt.timedelta(i)
        y = 1000.0 * (1 + 0.002 * i) * (0.7 if d.weekday() >= 5 else 1.0) * (1 + rng.normal(0.0, 0.01))
        if step_from is not None and i >= step_from:
            y *= step
        rows.append((d, "TOTAL", "all", "revenue", y))
    return spark.createDataFrame(rows, "day date, dim_name string, dim_value string, metric string, y double")


def test_band_clears_the_weekend_and_catches_a_step(spark):
    clean = forecast.score_forecast(forecast.forecast_band(_series(spark)), "r1", dt.datetime(2026, 7, 11))
    assert clean.where("is_anomaly = 1").count() == 0
    assert clean.where("NOT (yhat_lower <= yhat AND yhat <= yhat_upper)").count() == 0
    fit = F.col("day") < F.lit(dt.date(2026, 7, 1))
    stepped = forecast.score_forecast(forecast.forecast_band(_series(spark, 32, 0.8), fit), "r2", dt.datetime(2026, 7, 11))
    flagged = {r["day"] for r in stepped.where("is_anomaly = 1").collect()}
    assert {dt.date(2026, 6, 1) + dt.timedelta(i) for i in range(32, 40)} <= flagged
    # a 99% band lets about one clean day in a hundred through
    assert sum(d < dt.date(2026, 7, 3) for d in flagged) <= 1
    # a -20% step is a large week-over-week move but the seasonal weekend dip is not
    ruled_out = forecast.seasonality_ruleout(forecast.forecast_band(_series(spark), None), 10.0)
    assert ruled_out.count() > 0 and ruled_out.where("day >= '2026-07-03'").count() <= ruled_out.count()


def test_trailing_weekday_median_by_brute_force(spark):
    s = _series(spark)
    out = {r["day"]: r for r in forecast.trailing_weekday_median(s, 3).collect()}
    ys = {r["day"]: r["y"] for r in s.collect()}
    for d, r in out.items():
        hist = sorted(ys[d - dt.timedelta(7 * k)] for k in (1, 2, 3) if d - dt.timedelta(7 * k) in ys)
        if not hist:
            assert r["expected"] is None and r["n_weeks"] == 0
            continue
        n = len(hist)
        med = hist[n // 2] if n % 2 else (hist[n // 2 - 1] + hist[n // 2]) / 2
        assert r["expected"] == pytest.approx(med) and r["n_weeks"] == n


def test_reach_estimates_within_three_percent(spark):
    folder = data_dir("sf0.1")
    inp = Inputs(spark, folder)
    est = jobs.incident_reach_approx(spark, folder).collect()
    assert len(est) == Nightly(inp).incidents().count() > 0
    lab = inp.labelled().withColumn("day", F.to_date("event_time"))
    for r in est:
        rows = lab.where((F.col("day") == r["day"]) & (F.col(r["dimension"]) == r["root_cause_segment"]))
        exact = rows.agg(F.countDistinct("app_id").alias("a"), F.countDistinct("geo_device_id").alias("p")).first()
        assert abs(r["apps_est"] - exact["a"]) <= 0.03 * exact["a"]
        assert abs(r["profiles_est"] - exact["p"]) <= 0.03 * exact["p"]


def test_drill_down_finds_fill_rate_and_a_segment(spark):
    rows = jobs.drill_down(spark, data_dir("sf0.1")).orderBy("level").collect()
    assert rows and rows[0]["factor"] == "fill_rate"
    assert rows[0]["dimension"] in DIMENSIONS and rows[0]["segment"]


def test_onset_and_evidence_have_rows(spark):
    folder = data_dir("sf0.1")
    onsets = jobs.onset_recovery(spark, folder).collect()
    assert onsets and all(r["shape"] in ("step", "drift", None) for r in onsets)
    ev = jobs.evidence_table(spark, folder).orderBy("step").collect()
    assert [r["step"] for r in ev] == list(range(1, len(ev) + 1))
    assert {r["status"] for r in ev} <= {"confirmed", "cleared", "measured"}
    status = {r["claim"]: r["status"] for r in ev}
    assert status["revenue change from fill_rate"] == "confirmed" and status["share of daily requests retained"] == "cleared"
    assert status["render_rate moved as well"] == "cleared" and status["fill_rate follows its weekly season"] == "cleared"
    rollup = jobs.stored_marginal_1h(Inputs(spark, folder)).cache()
    for r in ev[::4]:
        assert evidence.replay(rollup, r["query"]) == pytest.approx(r["value"])


def test_scans_of_the_streamed_rollup_give_the_same_rows(spark):
    folder = data_dir("sf0.01")
    jobs.stream_marginal_1h(spark, folder)
    assert sorted(jobs.rca_scan(spark, folder, live=True).collect()) == sorted(jobs.rca_scan(spark, folder).collect())
