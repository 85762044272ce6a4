"""Stored tables follow their input; reruns neither lose nor double rows."""

import datetime as dt
import os
import shutil
import time

from pyspark.sql import functions as F

from faultline.operators import rca
from faultline.operators.books import in_window
from faultline.plans import backfill, jobs
from faultline.plans.current import keep_current, read_current
from faultline.plans.inputs import Inputs
from faultline.sources import tables

from .conftest import data_dir

WIN = rca.Windows("2026-06-01", "2026-06-01", "2026-06-02", "2026-06-02")


def copied_input(tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    for name in ("ad_events", "apps", "geo_devices", "advertisers"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_tasks_that_store_events_have_bounded_rows(spark, tmp_path):
    """Made-up events that compress to almost nothing."""
    folder = copied_input(tmp_path)
    row = spark.read.parquet(f"{data_dir('sf0.001')}/ad_events.parquet").limit(1)
    many = spark.range(5_000_000).selectExpr("timestamp_seconds(1780272000 + id DIV 10) AS t").join(F.broadcast(row))
    shutil.move(f"{folder}/ad_events.parquet", str(tmp_path / "old"))
    many.withColumn("event_time", F.col("t")).drop("t").write.parquet(f"{folder}/ad_events.parquet")
    stored = jobs.load_ad_events(spark, folder).groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert stored[0] == 5_000_000 and stored[1] <= 1.5 * 2_000_000


def requests(df):
    return df.where("dimension = 'ad_format'").agg(F.sum("requests")).first()[0]


def test_rollup_follows_added_events(spark, tmp_path):
    folder = copied_input(tmp_path)
    before = requests(jobs.stored_marginal_1h(Inputs(spark, folder)))
    events = spark.read.parquet(f"{folder}/ad_events.parquet")
    twice = str(tmp_path / "twice")
    events.unionByName(events).write.parquet(twice)
    shutil.move(f"{folder}/ad_events.parquet", str(tmp_path / "old"))
    shutil.copytree(twice, f"{folder}/ad_events.parquet")
    assert requests(jobs.stored_marginal_1h(Inputs(spark, folder))) == 2 * before


def test_a_new_file_updates_only_the_days_it_touches(spark, tmp_path):
    """Events delivered as two files; the second one is late for 3 June and has 1-2 July."""
    folder, store = copied_input(tmp_path), str(tmp_path / "store")
    events, parts = tables.read_events(spark, f"{data_dir('sf0.001')}/ad_events.parquet"), str(tmp_path / "parts")
    late = F.to_date("event_time").isin([dt.date(2026, 6, 3), dt.date(2026, 7, 1), dt.date(2026, 7, 2)]) & F.col("app_id").endswith("1")
    events.where(~late).coalesce(1).write.parquet(parts)
    shutil.move(f"{folder}/ad_events.parquet", str(tmp_path / "old"))
    shutil.copytree(parts, f"{folder}/ad_events.parquet")
    read = []

    def build(touched):
        read.append(sorted(r[0].isoformat() for r in touched.select(F.to_date("event_time")).distinct().collect()))
        return touched.groupBy(F.to_date("event_time").alias("day")).count()

    def stored():
        keep_current(Inputs(spark, folder), store, build, "day")
        return sorted(map(tuple, read_current(spark, store, "day").collect()))

    def wanted(rows):
        return sorted(map(tuple, rows.groupBy(F.to_date("event_time")).count().collect()))

    assert stored() == stored() == wanted(events.where(~late)) and len(read) == 1
    events.where(late).coalesce(1).write.mode("append").parquet(f"{folder}/ad_events.parquet")
    assert stored() == wanted(events)
    assert read[1:] == [["2026-06-03"], ["2026-07-01", "2026-07-02"]]
    # A file that is gone takes its events with it.
    name = next(f for f in os.listdir(f"{folder}/ad_events.parquet") if f.endswith(".parquet") and f not in os.listdir(parts))
    shutil.move(f"{folder}/ad_events.parquet/{name}", str(tmp_path / "gone.parquet"))
    assert stored() == wanted(events.where(~late)) and len(read) == 4


def test_corrected_batch_replaces_months_it_no_longer_has(spark, tmp_path):
    events = tables.read_events(spark, f"{data_dir('sf0.001')}/ad_events.parquet")
    july = events.where(F.col("event_time") >= F.lit(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)))
    path = str(tmp_path / "events")
    tables.store_events(events, path, "a")
    tables.store_events(july, path, "a")
    assert tables.read_event_store(spark, path).count() == july.count()


def test_partials_after_a_backfill_are_added(spark, tmp_path):
    inp = Inputs(spark, data_dir("sf0.001"))
    events, store = str(tmp_path / "events"), str(tmp_path / "rollup")
    tables.store_events(inp.events(), events, "a")
    first = jobs.build_marginal_1h(inp)
    backfill.write_rollup_partials(first, store, "stream-0")
    n = requests(backfill.backfill_marginal(spark, events, store, inp.dims()))
    assert n == inp.events().count()
    backfill.write_rollup_partials(first, store, "stream-1")
    assert requests(backfill.read_rollup_store(spark, store)) == 2 * n


def test_windows_are_utc_days_in_any_time_zone(spark):
    zone = os.environ.get("TZ")
    times = spark.sql("SELECT explode(sequence(timestamp'2026-06-15 00:00', timestamp'2026-06-18 00:00', interval 1 hour)) t")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        found = times.where(in_window("2026-06-16", "2026-06-16", "t")).agg(F.min(F.hour("t")), F.max(F.hour("t")), F.count("*"))
        assert tuple(found.first()) == (0, 23, 24)
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_checks_take_the_segment_to_look_at(spark):
    """Made-up traffic: video fills 3 of 4 requests, then 1 of 4, in DE only."""
    rows = []
    for day, fills in ((1, 3), (2, 1)):
        for i in range(4):
            rows.append((dt.datetime(2026, 6, day, 12, tzinfo=dt.timezone.utc), "video", "DE", int(i < fills)))
            rows.append((dt.datetime(2026, 6, day, 12, tzinfo=dt.timezone.utc), "banner", "FR", int(i < 2)))
    events = spark.createDataFrame(rows, "event_time timestamp, ad_format string, country string, is_filled int")
    found = rca.control_compare(events.withColumn("is_impression", F.lit(0)).withColumn("revenue", F.lit(0.0)), ("ad_format", "video"), "country", "fill_rate", WIN).collect()
    assert [(r["value"], r["r0"], r["r1"], r["base_den"]) for r in found] == [("DE", 0.75, 0.25, 4)]
