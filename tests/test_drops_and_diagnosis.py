"""Drops replace time ranges; incidents are traced to a crossing; alerts are ranked once."""

import datetime as dt

from pyspark.sql import functions as F

from faultline.operators import diagnosis, forecast
from faultline.plans import drops, jobs
from faultline.plans.inputs import Inputs
from faultline.sources.ranges import FIRST, LAST, live_ranges

from .conftest import data_dir


def utc(day, hour=0, minute=0):
    return dt.datetime(2026, 7, day, hour, minute, tzinfo=dt.timezone.utc)


def test_later_loads_cut_earlier_ranges():
    assert live_ranges({1: (FIRST, 10), 2: (10, 30), 3: (15, 20)}) == {3: [(15, 20)], 2: [(10, 15), (20, 30)], 1: [(FIRST, 10)]}
    assert live_ranges({1: (0, 5), 2: (FIRST, LAST)}) == {2: [(FIRST, LAST)], 1: []}


def test_corrected_drop_inside_an_hour(spark, tmp_path):
    """The rollup equals one built from what is stored, hour by hour."""
    inp, root, path = Inputs(spark, data_dir("sf0.001")), str(tmp_path / "drops"), str(tmp_path / "rollup")
    events = inp.events()
    drops.take_drop(events, inp.dims(), root, path, 1, drops.Drop())
    second = drops.Drop(utc(2, 9, 30), utc(4, 17, 10))
    kept = events.where(F.col("ad_format") != "video")
    drops.take_drop(kept, inp.dims(), root, path, 2, second)
    outside = events.where((F.col("event_time") < F.lit(second.since)) | (F.col("event_time") >= F.lit(second.until)))
    want = outside.unionByName(second.rows(kept)).groupBy("ad_format", F.date_trunc("hour", "event_time")).count()
    got = drops.read_rollup(spark, path).where("dimension = 'ad_format'").select("value", "hour", "requests")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_taking_in_drops_again_changes_nothing(spark):
    folder = data_dir("sf0.001")
    per_drop = "drop_no", "dimension"
    first = jobs.ingest_drops(spark, folder).groupBy(*per_drop).agg(F.sum("requests")).collect()
    again = jobs.ingest_drops(spark, folder).groupBy(*per_drop).agg(F.sum("requests")).collect()
    assert sorted(first) == sorted(again)
    n = Inputs(spark, folder).events().count()
    assert {r[2] for r in again if r["drop_no"] == 3} == {n}
    scan = jobs.stored_marginal_1h(Inputs(spark, folder)).where("dimension = 'country'")
    assert scan.agg(F.sum("requests")).first()[0] == n


def test_diagnosis_finds_the_crossing(spark):
    """Made-up traffic: video loses fills, but only in DE (a fifth of it)."""
    rows = []
    for day in range(1, 9):
        for country, n in (("DE", 20), ("FR", 40), ("US", 40)):
            fills = n // 2 if country != "DE" or day < 8 else 0
            rows += [(utc(day, 12), "video", country, int(i < fills)) for i in range(n)]
            rows += [(utc(day, 12), "banner", country, 1)] * 5
    events = spark.createDataFrame(rows, "event_time timestamp, ad_format string, country string, is_filled int")
    same = ["category", "publisher_tier", "region", "device_model", "os_version", "vertical", "campaign_type"]
    events = events.withColumns({c: F.lit("x") for c in same} | {"is_impression": F.lit(0), "is_click": F.lit(0), "revenue": F.lit(0.0)})
    day = dt.date(2026, 7, 8)
    episodes = spark.createDataFrame(
        [("fill_rate", "ad_format", "video", day, day), ("requests", "TOTAL", "all", day, day)],
        "metric string, dimension string, segment string, start_day date, end_day date",
    )
    cells = diagnosis.segment_cells(events, episodes.select("dimension", "segment"))
    found = {r["metric"]: r for r in diagnosis.diagnose(episodes, cells).collect()}
    fill = found["fill_rate"]
    assert (fill["baseline"], fill["observed"], fill["cross_dimension"], fill["core_values"]) == (0.5, 0.4, "country", ["DE"])
    assert abs(fill["core_share"] - 0.2) < 1e-12 and fill["verdict"] == "confined"
    # Requests did not change, so no dimension explains anything.
    assert tuple(found["requests"])[5:] == (115.0, 115.0, None, None, None, None)


def test_alerts_count_what_they_absorb(spark):
    """Made-up anomalies of one day: DE follows EU, EU follows the total; video stands alone."""
    day = dt.date(2026, 7, 8)
    names = [("country", "DE"), ("region", "EU"), ("TOTAL", "all"), ("ad_format", "video")]
    key = "day date, dim_name string, dim_value string, metric string"
    gated = spark.createDataFrame(
        [(day, a, b, "revenue", 1.0, 2.0, -2.0, -10.0 - i) for i, (a, b) in enumerate(names)],
        f"{key}, y double, yhat double, z double, revenue_at_risk double",
    )
    inherited = spark.createDataFrame(
        [(day, "country", "DE", "revenue", True, "region", "EU"), (day, "region", "EU", "revenue", True, "TOTAL", "all"),
         (day, "ad_format", "video", "revenue", False, "TOTAL", "all")],
        f"{key}, inherited boolean, parent_name string, parent_value string",
    )
    checked = spark.createDataFrame(
        [(day, a, b, "revenue", "downgraded" if b == "video" else "confirmed") for a, b in names], f"{key}, status string"
    )
    alerts = forecast.rank_alerts(gated, inherited, checked)
    got = alerts.select("dim_value", "absorbed", "alert_rank", "fires").orderBy("alert_rank").collect()
    assert [tuple(r) for r in got] == [("all", 2, 1, True), ("video", 0, 2, False)]
    assert forecast.trigger_messages(alerts).count() == 1


def test_forecast_alerts_account_for_every_gated_anomaly(spark):
    folder = data_dir("sf0.1")
    alerts = jobs.forecast_alerts(spark, folder).groupBy("day", "metric").agg((F.count("*") + F.sum("absorbed")).alias("n"))
    gated = jobs.gate_anomalies(spark, folder).groupBy("day", "metric").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, gated.collect()))
