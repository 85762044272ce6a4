"""A stream ends equal to the batch rollups: late rows, restarts and replays included."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from faultline.operators import detect, rollups
from faultline.plans.inputs import Inputs
from faultline.plans.nightly import Nightly
from faultline.sources import partials
from faultline.streaming import rollups as st

from .conftest import data_dir


def _landing(spark, folder, parts):
    """Write the events into ``parts`` files in arrival (stored) order."""
    land = tempfile.mkdtemp(prefix="landing-")
    ev = spark.read.parquet(f"{folder}/ad_events.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = ev.count()
    edges = [int(n * i / parts) for i in range(parts + 1)]
    ordered = ev.orderBy("_i").withColumn("_k", F.row_number().over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("_i")) - 1)
    for i in range(parts):
        chunk = ordered.where((F.col("_k") >= edges[i]) & (F.col("_k") < edges[i + 1])).drop("_i", "_k")
        chunk.coalesce(1).write.parquet(os.path.join(land, f"part-{i:03d}"))
    return land


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_after_restart_and_replay(spark):
    folder = data_dir("sf0.001")
    land = _landing(spark, folder, 4)
    store = tempfile.mkdtemp(prefix="stream-")
    inp = Inputs(spark, folder)
    batch = rollups.rollup_totals_1m(inp.events())

    # first run sees the first two files, one per micro-batch
    only_two = os.path.join(land, "part-00[01]", "*.parquet")
    st.stream_totals_1m(st.file_stream(spark, only_two, 1), store)
    # restart over all four files: progress resumes from the checkpoint
    all_files = os.path.join(land, "part-*", "*.parquet")
    out = st.stream_totals_1m(st.file_stream(spark, all_files, 1), store)
    assert _same(out.select(*batch.columns), batch)

    # replay the last micro-batch: drop its commit mark and run again
    commits = sorted(glob.glob(os.path.join(store, "_checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = st.stream_totals_1m(st.file_stream(spark, all_files, 1), store)
    assert _same(again.select(*batch.columns), batch)


def test_stream_marginal_equals_batch(spark):
    folder = data_dir("sf0.001")
    land = _landing(spark, folder, 3)
    inp = Inputs(spark, folder)
    out = st.stream_marginal_1h(st.file_stream(spark, os.path.join(land, "part-*", "*.parquet"), 1), inp.dims(), tempfile.mkdtemp(prefix="stream-"))
    batch = rollups.rollup_marginal_1h(inp.labelled())
    key = ["dimension", "value", "hour"]
    j = out.join(batch.select(*key, F.col("requests").alias("b"), F.col("revenue").alias("bv")), key, "full")
    assert j.where(F.col("requests").isNull() | F.col("b").isNull() | (F.col("requests") != F.col("b"))).count() == 0
    assert j.where(F.abs(F.col("revenue") - F.col("bv")) > 1e-9).count() == 0


def test_stream_alerts_equal_batch_alerts(spark):
    folder = data_dir("sf0.01")
    land = _landing(spark, folder, 3)
    n = Nightly(Inputs(spark, folder), store=tempfile.mkdtemp(prefix="nightly-"))
    # thresholds scaled to the small sample so that alerts exist
    th = dict(min_requests=300, min_impressions=150, z_min=3.0)
    out = st.stream_alerts(
        st.file_stream(spark, os.path.join(land, "part-*", "*.parquet"), 1), n.inputs.dims(), n.price_book(), n.fill_book(),
        tempfile.mkdtemp(prefix="stream-"), **th,
    )
    batch = detect.score_alerts(n.expected_fills(), n.expected_revenue(), **th)
    assert batch.count() > 0
    key = ["day", "dimension", "segment", "metric"]
    j = out.join(batch.select(*key, F.col("z").alias("bz")), key, "full")
    assert j.where(F.col("z").isNull() | F.col("bz").isNull()).count() == 0
    assert j.where(F.abs(F.col("z") - F.col("bz")) > 0.011).count() == 0


def test_old_batches_are_merged_without_changing_totals(spark):
    """Seven micro-batches, merged two by two: batches 0-3 and 4-5 each become one part."""
    folder = data_dir("sf0.001")
    land = _landing(spark, folder, 7)
    store = tempfile.mkdtemp(prefix="stream-")
    stream = st.file_stream(spark, os.path.join(land, "part-*", "*.parquet"), 1)
    out = st.stream_totals_1m(stream, store, fan_in=2)
    batch = rollups.rollup_totals_1m(Inputs(spark, folder).events())
    exact = ["minute", "requests", "fills", "impressions", "clicks", F.round("revenue", 9)]
    assert _same(out.select(*exact), batch.select(*exact))
    live = {source for _, source in partials.live_parts(spark, os.path.join(store, "partials"))}
    wide = {partials.batch_source(*r) for r in ((0, 3), (4, 5), (6, 6))}
    assert live <= wide and partials.batch_source(0, 3) in live


def test_streams_without_rows_or_impressions(spark, tmp_path):
    """Made-up input: first nothing, then one request that was not filled."""
    folder = data_dir("sf0.001")
    n = Nightly(Inputs(spark, folder), store=str(tmp_path / "nightly"))
    events = n.events()
    for i, rows in enumerate((events.limit(0), events.where("is_filled = 0 and is_impression = 0").limit(1))):
        land = str(tmp_path / f"land{i}")
        rows.coalesce(1).write.parquet(land)
        stream = st.file_stream(spark, land)
        assert st.stream_totals_1m(stream, str(tmp_path / f"totals{i}")).count() == i
        alerts = st.stream_alerts(stream, n.inputs.dims(), n.price_book(), n.fill_book(), str(tmp_path / f"alerts{i}"))
        assert alerts.columns == detect.ALERT_COLUMNS and alerts.count() == 0
