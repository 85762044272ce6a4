"""Laws the jobs must keep, on the sample tables and on the odd copy."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from faultline.operators import rollups
from faultline.operators.enrich import Dimensions, label_events, resolve_overlaps
from faultline.plans import jobs
from faultline.plans.inputs import Inputs
from faultline.schemas import DIMENSIONS, MEASURES
from faultline.sources import tables

from .conftest import data_dir

ODD = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def test_labelling_keeps_every_event_on_odd_data(spark):
    inp = Inputs(spark, ODD)
    assert inp.labelled().count() == spark.read.parquet(f"{ODD}/ad_events.parquet").count()


def test_overlapping_snapshots_are_stored_and_reported(spark, tmp_path):
    jan, cut = dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 6)
    apps = _snap(spark, [("a", "x", "T1", jan, None), ("a", "y", "T1", cut, None), ("b", "x", "T2", jan, cut), ("b", "x", "T2", cut, None)])
    stored = tables.store_dimensions({"apps": apps}, str(tmp_path / "dims"))
    assert stored.count() == 8 and stored.where("id = 'a' and valid_to is null").count() == 4
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "dims_overlaps")).collect()] == ["a"]
    with pytest.raises(tables.AmbiguousSnapshotsError, match="'b' has 2 rows"):
        tables.store_dimensions({"apps": apps.union(_snap(spark, [("b", "z", "T3", cut, jan)]))}, str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()


def test_an_older_label_applies_again_after_a_newer_one_has_ended(spark):
    def day(d):
        return dt.datetime(2026, 7, d)

    rows = [("a", "long", "T1", day(1), None), ("a", "short", "T2", day(5), day(8)), ("b", "gone", "T1", day(1), day(3)), ("b", "back", "T1", day(6), None)]
    spans = resolve_overlaps(_snap(spark, rows), "apps").collect()
    found = sorted((r.app_id, r.category, r.valid_from.day, r.valid_until and r.valid_until.day) for r in spans)
    assert found == [("a", "long", 1, 5), ("a", "long", 8, None), ("a", "short", 5, 8), ("b", "back", 6, None), ("b", "gone", 1, 3)]


def test_dimension_load_row_law(spark):
    out = jobs.load_dimension_snapshots(spark, data_dir("sf0.01"))
    n = {t: spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet").count() for t in ("apps", "geo_devices", "advertisers")}
    assert out.count() == 2 * n["apps"] + 4 * n["geo_devices"] + 2 * n["advertisers"]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "app_id string, category string, publisher_tier string, valid_from timestamp, valid_to timestamp")


def test_as_of_lookup_edges(spark):
    cut = dt.datetime(2026, 7, 6)
    apps = _snap(spark, [
        ("a", "old", "T1", dt.datetime(2026, 1, 1), cut),
        ("a", "new", "T2", cut, None),
        # left open beside a newer row: the newer row wins from its start
        ("b", "stale", "T1", dt.datetime(2026, 1, 1), None),
        ("b", "fresh", "T3", cut, None),
        # the same row delivered twice
        ("c", "dup", "T1", dt.datetime(2026, 1, 1), None),
        ("c", "dup", "T1", dt.datetime(2026, 1, 1), None),
    ])
    geo = spark.createDataFrame([("g", "EU", "DE", "d1", "os_1", dt.datetime(2026, 1, 1), None)],
                                "geo_device_id string, region string, country string, device_model string, os_version string, valid_from timestamp, valid_to timestamp")
    adv = spark.createDataFrame([("x", "games", "cpm", dt.datetime(2026, 1, 1), None)],
                                "advertiser_id string, vertical string, campaign_type string, valid_from timestamp, valid_to timestamp")
    dims = Dimensions.prepare({"apps": apps, "geo_devices": geo, "advertisers": adv})
    ev = spark.createDataFrame([
        (cut - dt.timedelta(microseconds=1000), "a", "g", "x", "video"),
        (cut, "a", None, "", "VIDEO"),
        (cut + dt.timedelta(hours=1), "b", "unknown-id", None, "banner"),
        (cut - dt.timedelta(hours=1), "b", "g", "nobody", "banner"),
        (cut, "c", "g", "x", "banner"),
        (cut, " a", "g", "x", "banner"),
    ], "event_time timestamp, app_id string, geo_device_id string, advertiser_id string, ad_format string")
    ev = ev.select("*", F.lit(1).cast("tinyint").alias("is_filled"), F.lit(1).cast("tinyint").alias("is_impression"),
                   F.lit(0).cast("tinyint").alias("is_click"), F.lit(0.01).alias("revenue"))
    ev = tables.normalize_events(ev)
    out = label_events(ev, dims).orderBy("event_time", "app_id").collect()
    assert len(out) == 6
    by = [(r["app_id"], r["category"], r["country"], r["vertical"], r["ad_format"]) for r in out]
    assert ("b", "stale", "DE", "unknown", "banner") in by        # before the newer row starts
    assert ("a", "old", "DE", "games", "video") in by             # just before the cut
    assert ("a", "new", "unknown", "UNFILLED", "VIDEO") in by     # at the cut: newer row; NULL profile; no advertiser
    assert ("c", "dup", "DE", "games", "banner") in by            # a copied row does not double the event
    assert (" a", "unknown", "DE", "games", "banner") in by       # ids match exactly
    assert ("b", "fresh", "unknown", "UNFILLED", "banner") in by  # NULL advertiser reads as ''


def test_marginals_add_up_to_hour_totals(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    r = rollups.rollup_marginal_1h(inp.labelled())
    per_dim = r.groupBy("dimension", "hour").agg(*[F.sum(m).alias(m) for m in MEASURES])
    totals = rollups.rollup_totals_1m(inp.events()).groupBy(F.date_trunc("hour", "minute").alias("hour")).agg(
        *[F.sum(m).alias("t_" + m) for m in MEASURES]
    )
    j = per_dim.join(totals, "hour")
    assert j.count() == 9 * totals.count()
    for m in MEASURES[:4]:
        assert j.where(F.col(m) != F.col("t_" + m)).count() == 0
    assert j.where(F.abs(F.col("revenue") - F.col("t_revenue")) > 1e-6).count() == 0
    assert sorted(r.select("dimension").distinct().toPandas()["dimension"]) == sorted(DIMENSIONS)


def test_rollup_does_not_depend_on_partitioning(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    dims = inp.dims()
    a = rollups.rollup_marginal_1h(label_events(inp.events().repartition(1), dims))
    b = rollups.rollup_marginal_1h(label_events(inp.events().repartition(7, "app_id"), dims))
    key = ["dimension", "value", "hour"]
    diff = a.join(b.select(*key, *[F.col(m).alias("b_" + m) for m in MEASURES]), key, "full")
    assert diff.where(F.col("requests").isNull() | F.col("b_requests").isNull() | (F.col("requests") != F.col("b_requests"))).count() == 0


def test_restated_history_keeps_hour_totals(spark):
    folder = data_dir("sf0.01")
    restated = jobs.restate_history(spark, folder)
    as_of = rollups.rollup_marginal_1h(Inputs(spark, folder).labelled()).where(F.col("hour") < F.lit(dt.datetime(2026, 7, 6)))
    a = restated.groupBy("dimension", "hour").agg(F.sum("requests").alias("r"))
    b = as_of.groupBy("dimension", "hour").agg(F.sum("requests").alias("s"))
    j = a.join(b, ["dimension", "hour"], "full")
    assert j.where(F.col("r").isNull() | F.col("s").isNull() | (F.col("r") != F.col("s"))).count() == 0
    # ... while the split between values differs after relabelling
    assert restated.exceptAll(as_of).count() > 0


def test_event_load_replaces_a_rerun_and_appends_a_new_batch(spark):
    folder = data_dir("sf0.001")
    n = spark.read.parquet(f"{folder}/ad_events.parquet").count()
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "store")
    ev = Inputs(spark, folder).events()
    tables.store_events(ev, path, "first")
    tables.store_events(ev, path, "first")
    assert tables.read_event_store(spark, path).count() == n
    tables.store_events(ev, path, "second")
    assert tables.read_event_store(spark, path).count() == 2 * n
    month = tables.read_event_store(spark, path).select("month").distinct().orderBy("month").first()["month"]
    assert month == "202606"


def test_backfill_is_idempotent_and_leaves_other_months(spark):
    from faultline.plans.backfill import backfill_marginal, read_rollup_store, write_rollup_partials

    folder = data_dir("sf0.001")
    inp = Inputs(spark, folder)
    root = tempfile.mkdtemp(prefix="backfill-")
    events, rollup = os.path.join(root, "events"), os.path.join(root, "rollup")
    tables.store_events(inp.events(), events, "b1")
    full = rollups.rollup_marginal_1h(inp.labelled())
    # streamed partials of both months, then a backfill of June only
    write_rollup_partials(full, rollup, "stream-0000000001")
    first = sorted(map(tuple, backfill_marginal(spark, events, rollup, inp.dims(), ["202606"]).collect()))
    again = sorted(map(tuple, backfill_marginal(spark, events, rollup, inp.dims(), ["202606"]).collect()))
    assert first == again and len(first) > 0
    merged = read_rollup_store(spark, rollup)
    assert _rollups_equal(merged, full)


def _rollups_equal(a, b) -> bool:
    """Same keys, equal counts, revenue equal up to summation order."""
    key = ["dimension", "value", "hour"]
    j = a.join(b.select(*key, *[F.col(m).alias("b_" + m) for m in MEASURES]), key, "full")
    bad = F.col("requests").isNull() | F.col("b_requests").isNull()
    for m in MEASURES[:4]:
        bad = bad | (F.col(m) != F.col("b_" + m))
    bad = bad | (F.abs(F.col("revenue") - F.col("b_revenue")) > 1e-9)
    return j.where(bad).count() == 0


def test_publishing_replaces_only_its_own_run(spark):
    folder = data_dir("sf0.1")
    n = jobs.publish_findings(spark, folder, run_id="run-a").count()
    assert n > 0
    jobs.publish_findings(spark, folder, run_id="run-b")
    again = jobs.publish_findings(spark, folder, run_id="run-a")
    assert again.count() == n
    assert again.select("run_id").distinct().collect()[0]["run_id"] == "run-a"


def test_outbox_ids_are_stable_and_unique(spark):
    folder = data_dir("sf0.1")
    first = sorted(r["alert_id"] for r in jobs.alert_outbox(spark, folder).collect())
    ids = [r["alert_id"] for r in jobs.alert_outbox(spark, folder).collect()]
    assert len(ids) == len(set(ids)) > 0
    assert sorted(ids) == first


def test_score_new_batch_equals_the_full_timeline(spark):
    folder = data_dir("sf0.1")
    drop = sorted(map(tuple, jobs.score_new_batch(spark, folder).collect()))
    full = sorted(map(tuple, jobs.incident_timeline(spark, folder).where(F.col("day") >= F.lit(dt.date(2026, 7, 6))).collect()))
    assert drop == full and len(drop) > 0


def test_lmdi_and_rate_mix_identities_on_data(spark):
    folder = data_dir("sf0.01")
    lm = jobs.lmdi_attribution(spark, folder).groupBy("day").agg(F.sum("contribution").alias("c"))
    ev = Inputs(spark, folder).events()
    win = jobs.FILL_WINDOWS
    base_rev = ev.where(win.in_base_time("event_time")).agg(F.sum("revenue")).first()[0] / win.base_days()
    test_rev = {r["day"]: r["rev"] for r in ev.where(win.in_test_time("event_time")).groupBy(F.to_date("event_time").alias("day")).agg(F.sum("revenue").alias("rev")).collect()}
    for r in lm.collect():
        assert r["c"] == pytest.approx(test_rev[r["day"]] - base_rev, rel=1e-9, abs=1e-9)
    seg = jobs.rca_seg(spark, folder)
    scan = {r["dimension"]: r for r in jobs.rca_scan(spark, folder).collect()}["os_version"]
    total = seg.agg(F.sum("total_effect").alias("t")).first()["t"]
    assert total == pytest.approx(scan["observed"] - scan["baseline"], abs=1e-4)
