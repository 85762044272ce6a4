"""Hand-computed vectors for the formulas, on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from faultline.operators import detect, rca
from faultline.operators.books import fill_book_from_cells
from faultline.functions.metrics import upper_median

D = dt.date(2026, 6, 2)


def test_upper_median_takes_position_floor_n_over_2(spark):
    df = spark.createDataFrame([(x,) for x in (0.4, 0.1, 0.3, 0.2)] + [(None,)], "x double")
    assert df.agg(upper_median("x").alias("m")).first()["m"] == pytest.approx(0.3)
    odd = spark.createDataFrame([(x,) for x in (5.0, 1.0, 3.0)], "x double")
    assert odd.agg(upper_median("x").alias("m")).first()["m"] == pytest.approx(3.0)


def test_fill_book_is_upper_median_of_daily_rates(spark):
    # four training days with fill rates 0.1 .. 0.4 in one cell
    cells = spark.createDataFrame(
        [(D + dt.timedelta(i), "T1", "banner", "US", 100, 10 * (i + 1), 5 * (i + 1), 0.0) for i in range(4)],
        "day date, tier string, ad_format string, country string, requests long, fills long, impressions long, imp_revenue double",
    )
    row = fill_book_from_cells(cells).first()
    assert row["fill_rate"] == pytest.approx(0.3)
    assert row["render_rate"] == pytest.approx(0.5)


def _expected_fills(spark, **kw):
    base = dict(day=D, dimension="os_version", value="os_1", requests=10000, fills=4800, fills_expected=8000.0,
                impressions=4000, imps_expected=7200.0, revenue=12.0)
    base.update(kw)
    return spark.createDataFrame([base])


def test_fill_rate_alert_vector(spark):
    alerts = detect.grade_alerts(detect.rate_scores(_expected_fills(spark)), z_min=8)
    fill = alerts.where("metric = 'fill_rate'").first()
    assert fill["deviation_pct"] == pytest.approx(-40.0)
    assert fill["z"] == pytest.approx(-50.0)
    assert fill["severity"] == "P1"
    assert fill["revenue_impact_usd"] == pytest.approx(-8.0)
    assert fill["scope"] == "segment"


def test_render_rate_alert_vector(spark):
    alerts = detect.grade_alerts(detect.rate_scores(_expected_fills(spark)), z_min=8)
    render = alerts.where("metric = 'render_rate'").first()
    assert render["baseline"] == pytest.approx(0.9)
    assert render["z"] == pytest.approx(-9.62)
    assert render["severity"] == "P2"
    assert render["revenue_impact_usd"] == pytest.approx(-0.96)


def test_price_alert_vector(spark):
    er = spark.createDataFrame([dict(day=D, dimension="TOTAL", value="all", impressions=2000, revenue=7.0, revenue_expected=10.0)])
    a = detect.grade_alerts(detect.price_scores(er)).first()
    assert (a["baseline"], a["observed"]) == (pytest.approx(5.0), pytest.approx(3.5))
    assert a["z"] == pytest.approx(-60.0)
    assert a["severity"] == "P1"
    assert a["revenue_impact_usd"] == pytest.approx(-3.0)
    assert a["scope"] == "total"


def test_volume_floor_keeps_thin_segments_out(spark):
    thin = _expected_fills(spark, requests=4999)
    assert detect.rate_scores(thin).count() == 0


def test_zero_fills_give_null_not_error(spark):
    df = _expected_fills(spark, fills=0, impressions=0, revenue=0.0)
    rows = {r["metric"]: r for r in detect.rate_scores(df).collect()}
    assert rows["render_rate"]["obs"] is None
    assert rows["render_rate"]["z"] is None
    assert rows["fill_rate"]["impact"] is None


def test_fills_without_impressions_have_no_price(spark):
    """A total render outage: the gap in fills has no value that could be known."""
    row = spark.createDataFrame([(dt.date(2026, 7, 1), "country", "DE", 10_000, 4_000, 8_000.0, 0, 7_000.0, 0.0)],
                                "day date, dimension string, value string, requests long, fills long, fills_expected double, impressions long, imps_expected double, revenue double")
    rows = {r["metric"]: r for r in detect.rate_scores(row).collect()}
    assert rows["fill_rate"]["z"] < -8 and rows["fill_rate"]["impact"] is None and rows["render_rate"]["impact"] is None


def test_volume_alert_vector(spark):
    days = [dt.date(2026, 6, 1) + dt.timedelta(i) for i in range(5)]  # Monday to Friday
    daily = spark.createDataFrame(list(zip(days, [98, 100, 102, 104, 50])), "day date, requests long")
    out = detect.volume_alerts(daily).collect()
    assert len(out) == 1
    assert out[0]["day"] == days[4]
    assert out[0]["baseline"] == 100.0
    assert out[0]["z"] == pytest.approx(-16.86)
    assert out[0]["severity"] == "P1"


def test_volume_zero_mad_does_not_divide_by_zero(spark):
    days = [dt.date(2026, 6, 1) + dt.timedelta(i) for i in range(5)]
    daily = spark.createDataFrame(list(zip(days, [100, 100, 100, 100, 90])), "day date, requests long")
    out = detect.volume_alerts(daily).collect()
    assert len(out) == 1 and out[0]["z"] < -1e6


def _rollup(spark, rows):
    return spark.createDataFrame(rows, "dimension string, value string, hour timestamp, requests long, fills long, impressions long, clicks long, revenue double")


BASE_H = dt.datetime(2026, 6, 9, 10)
TEST_H = dt.datetime(2026, 6, 16, 10)
WIN = rca.Windows("2026-06-09", "2026-06-09", "2026-06-16", "2026-06-16")


def test_scan_vector(spark):
    # shares 0.2 / 0.8; rates 0.8 -> 0.4 and 0.8 -> 0.8
    r = _rollup(spark, [
        ("os_version", "a", BASE_H, 200, 160, 0, 0, 0.0), ("os_version", "a", TEST_H, 200, 80, 0, 0, 0.0),
        ("os_version", "b", BASE_H, 800, 640, 0, 0, 0.0), ("os_version", "b", TEST_H, 800, 640, 0, 0, 0.0),
    ])
    row = rca.rca_scan(r, "fill_rate", WIN).first()
    assert row["delta"] == pytest.approx(-0.08)
    assert row["dispersion"] == pytest.approx(0.16)
    assert row["concentration"] == pytest.approx(2.0)
    assert row["worst_seg_x"] == pytest.approx(5.0)


def test_rate_mix_vector_and_identity(spark):
    # rates fixed at 0.8 and 0.4; shares 0.5/0.5 -> 0.25/0.75
    r = _rollup(spark, [
        ("ad_format", "a", BASE_H, 500, 400, 0, 0, 0.0), ("ad_format", "a", TEST_H, 250, 200, 0, 0, 0.0),
        ("ad_format", "b", BASE_H, 500, 200, 0, 0, 0.0), ("ad_format", "b", TEST_H, 750, 300, 0, 0, 0.0),
    ])
    rows = {x["segment"]: x for x in rca.rca_seg(r, "fill_rate", "ad_format", WIN).collect()}
    assert rows["a"]["rate_effect"] == pytest.approx(0.0) and rows["b"]["rate_effect"] == pytest.approx(0.0)
    assert rows["a"]["mix_effect"] == pytest.approx(-0.2)
    assert rows["b"]["mix_effect"] == pytest.approx(0.1)
    assert rows["a"]["traffic_share"] == "25.0%" and rows["b"]["change"] == "+0.0%"
    # rate + mix over all segments equals the overall change
    assert sum(x["total_effect"] for x in rows.values()) == pytest.approx(0.5 - 0.6)


def test_scan_drops_segments_missing_from_a_window(spark):
    r = _rollup(spark, [
        ("os_version", "a", BASE_H, 100, 80, 0, 0, 0.0), ("os_version", "a", TEST_H, 100, 40, 0, 0, 0.0),
        ("os_version", "only_base", BASE_H, 100, 80, 0, 0, 0.0),
    ])
    assert rca.rca_scan(r, "fill_rate", WIN).first()["segments"] == 1


def test_scan_with_no_change_gives_null_concentration(spark):
    r = _rollup(spark, [("os_version", "a", BASE_H, 100, 80, 0, 0, 0.0), ("os_version", "a", TEST_H, 100, 80, 0, 0, 0.0)])
    row = rca.rca_scan(r, "fill_rate", WIN).first()
    assert row["concentration"] is None and row["worst_seg_x"] is None


def test_unknown_metric_is_rejected(spark):
    with pytest.raises(ValueError):
        rca.rca_scan(_rollup(spark, []), "clicks_per_day", WIN)


def test_lmdi_vector_sums_to_change(spark):
    # revenue 100 -> 90, requests x1.2, fill rate x0.75, render and price unchanged
    def events(day, n, filled, price):
        return [(dt.datetime.combine(day, dt.time(12)), "a", "g", "x", "banner", 1 if i < filled else 0, 1 if i < filled else 0, 0, price if i < filled else 0.0) for i in range(n)]

    base_day, test_day = dt.date(2026, 6, 9), dt.date(2026, 6, 16)
    rows = events(base_day, 100, 80, 1.25) + events(test_day, 120, 72, 1.25)
    ev = spark.createDataFrame(rows, "event_time timestamp, app_id string, geo_device_id string, advertiser_id string, ad_format string, is_filled tinyint, is_impression tinyint, is_click tinyint, revenue double")
    out = {r["factor"]: r["contribution"] for r in rca.lmdi_attribution(ev, rca.Windows("2026-06-09", "2026-06-09", "2026-06-16", "2026-06-16")).collect()}
    assert out["requests"] == pytest.approx(17.3045, abs=1e-4)
    assert out["fill_rate"] == pytest.approx(-27.3045, abs=1e-4)
    assert out["render_rate"] == pytest.approx(0.0, abs=1e-9) and out["price"] == pytest.approx(0.0, abs=1e-9)
    assert sum(out.values()) == pytest.approx(-10.0)


def test_log_mean_equal_values(spark):
    from faultline.functions.metrics import log_mean

    row = spark.range(1).select(log_mean(F.lit(5.0), F.lit(5.0)).alias("a"), log_mean(F.lit(math.e), F.lit(1.0)).alias("b")).first()
    assert row["a"] == 5.0 and row["b"] == pytest.approx(math.e - 1.0)
