"""Runnable jobs: each takes a session and a folder of input tables and returns
its result as a DataFrame.

Jobs that maintain a stored table (the event store, rollups, expected values,
alerts, published findings) write it under the shared folder named by
``spark.checkpoint.dir`` and return what was stored, read back.  The dates in
the defaults match the sample traffic; pass your own for other data.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.metrics import is_weekday, month_of
from faultline.operators import books as bk
from faultline.operators import detect, diagnosis, diagnostics, expected, forecast, incidents, rca, rollups
from faultline.operators.breaks import minute_breaks
from faultline.operators.causes import search_causes
from faultline.operators.daily import diagnose_days
from faultline.operators.drivers import select_book_drivers as choose_drivers
from faultline.operators.enrich import Dimensions, attach_labels, label_events
from faultline.operators.evidence import evidence_table as build_evidence
from faultline.operators.onset import onset_recovery as find_onsets
from faultline.operators.reconcile import reconcile_forecast
from faultline.operators.sweep import entity_findings as find_entities
from faultline.plans import drops
from faultline.plans.backfill import backfill_marginal, read_rollup_store
from faultline.plans.current import keep_current, mark_current
from faultline.plans.inputs import Inputs
from faultline.plans.late_labels import apply_labels
from faultline.plans.lifecycle import AlertLedger
from faultline.plans.nightly import (
    SERIES_ORIGIN, SNAPSHOT_CUT, TRAIN_END, TRAIN_START, Nightly, input_store, label_store, run_store,
)
from faultline.plans.partials import merge_partials_daily
from faultline.schemas import ADVERTISER_DIMENSIONS, DIMENSIONS, EVENT_COLUMNS, MEASURES, TOTAL_DIMENSION
from faultline.session import cut_lineage
from faultline.sources import tables
from faultline.sources.ranges import replace_range, stored_loads

# Example investigation windows of the sample traffic: a fill-rate drop on
# Tuesday-Thursday 2026-06-16..18 against the same weekdays a week earlier,
# and a price shift between video and rewarded formats on 2026-07-09..10.
FILL_WINDOWS = rca.Windows("2026-06-09", "2026-06-11", "2026-06-16", "2026-06-18")
PRICE_WINDOWS = rca.Windows("2026-07-06", "2026-07-08", "2026-07-09", "2026-07-10")

ENRICHED_COLUMNS = EVENT_COLUMNS + DIMENSIONS[1:]


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def detached(job):
    """Return the job's result as a checkpointed copy.

    Results read from the nightly store would otherwise fail if a later run
    replaced the store before they were consumed; the copy lives in its own
    folder under the checkpoint directory.  Used for small report outputs.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        return cut_lineage(job(spark, data_dir, *args, **kwargs))

    return run


# ---------------------------------------------------------------- loading

def load_dimension_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three label tables and write them to the dimension store
    (one long table: source, id, attribute, label, validity)."""
    inp = _inputs(spark, data_dir)
    return tables.store_dimensions(inp.raw_dimensions(), posixpath.join(run_store(inp, "store"), "dimensions"))


def load_ad_events(spark: SparkSession, data_dir: str, batch_id: str = "ad_events") -> DataFrame:
    """Load the ad-request file into the month-partitioned event store as one
    batch; rerunning the same batch replaces it, a new batch id appends."""
    inp = _inputs(spark, data_dir)
    path = posixpath.join(input_store(inp), "events")
    tables.store_events(inp.events(), path, batch_id)
    return tables.read_event_store(spark, path).where(F.col("batch") == batch_id).drop("batch")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its nine segment labels, as valid at event time."""
    return _inputs(spark, data_dir).labelled().select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- rollups

def _store_by_month(df: DataFrame, path: str, time_col: str, sort_cols: list[str]) -> DataFrame:
    out = df.withColumn("month", month_of(time_col))
    tables.replace_partitioned(out, path, ["month"], sort_cols)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def rollup_totals_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute totals, stored by month."""
    inp = _inputs(spark, data_dir)
    path = posixpath.join(input_store(inp), "rollup_totals_1m")
    out = _store_by_month(rollups.rollup_totals_1m(inp.events()), path, "minute", ["minute"])
    return out.select("minute", *MEASURES)


def build_marginal_1h(inp: Inputs) -> DataFrame:
    return rollups.rollup_marginal_1h(inp.labelled())


def _window_months(*wins: rca.Windows) -> list[str]:
    months = set()
    for w in wins:
        for a, b in ((w.base_start, w.base_end), (w.test_start, w.test_end)):
            d, end = dt.date.fromisoformat(a), dt.date.fromisoformat(b)
            while d <= end:
                months.add(f"{d:%Y%m}")
                d += dt.timedelta(days=1)
    return sorted(months)


def _marginal_path(inp: Inputs) -> str:
    return posixpath.join(label_store(inp), "hourly_marginals")


def stored_marginal_1h(inp: Inputs, months: list[str] | None = None) -> DataFrame:
    """The drill-down layer: the stored hourly marginal rollup of this input
    folder, read back pruned to ``months``.

    Root-cause scans read this table -- a few hundred rows per hour -- instead
    of the raw events.  It is built on first use; new event files then update
    the days they touch.  ``ingest_drops`` writes to it too.
    """
    path = _marginal_path(inp)
    keep_current(inp, path, lambda events: rollups.rollup_marginal_1h(label_events(events, inp.dims())), "hour")
    out = drops.read_rollup(inp.spark, path)
    if months is not None:
        out = out.where(F.col("month").isin(months))
    return out.select("dimension", "value", "hour", *MEASURES)


def _holds_all_loads(inp: Inputs, path: str, n: int) -> None:
    """Mark the rollup as current after a rebuild, unless later updates lie on top."""
    if max(stored_loads(inp.spark, path)) < n:
        mark_current(inp, path, n - 1)


def rollup_marginal_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly marginal rollup of the nine dimensions, stored by month."""
    inp = _inputs(spark, data_dir)
    path = _marginal_path(inp)
    replace_range(build_marginal_1h(inp), path, 0, "hour")
    _holds_all_loads(inp, path, 1)
    return drops.read_rollup(spark, path, [0]).select("dimension", "value", "hour", *MEASURES)


#: Deliveries of the sample traffic; the third sends 2026-07-08 again.
SAMPLE_DROPS = (
    drops.Drop(until=SNAPSHOT_CUT),
    drops.Drop(SNAPSHOT_CUT, SNAPSHOT_CUT + dt.timedelta(days=3)),
    drops.Drop(SNAPSHOT_CUT + dt.timedelta(days=2)),
)


def ingest_drops(spark: SparkSession, data_dir: str, deliveries: tuple[drops.Drop, ...] = SAMPLE_DROPS) -> DataFrame:
    """Take in the deliveries one after the other and show, by day, what the
    hourly rollup that root-cause jobs read holds after each."""
    inp = _inputs(spark, data_dir)
    root, path, seen = posixpath.join(input_store(inp), "drops"), _marginal_path(inp), []
    for number, drop in enumerate(deliveries, 1):
        drops.take_drop(drop.rows(inp.events()), inp.dims(), root, path, number, drop)
        held = merge_partials_daily(drops.read_rollup(spark, path, range(1, number + 1)))
        seen.append(held.select(F.lit(number).alias("drop_no"), "*"))
    if deliveries[0].since is None and deliveries[-1].until is None:
        _holds_all_loads(inp, path, len(deliveries) + 1)
    return functools.reduce(DataFrame.unionByName, seen)


def rollup_os_country_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OS version x country rollup, stored by month."""
    inp = _inputs(spark, data_dir)
    lab = attach_labels(inp.events(), inp.dims(), "geo_devices", ["os_version", "country"])
    path = posixpath.join(input_store(inp), "rollup_os_country_1h")
    out = _store_by_month(rollups.rollup_pair_1h(lab, "os_version", "country"), path, "hour", ["os_version", "country", "hour"])
    return out.select("os_version", "country", "hour", *rollups.PAIR_MEASURES)


def backfill_rollups(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Rebuild the hourly marginal rollup of the chosen months (default: all
    present) from stored events, which are loaded first if they were not yet."""
    inp = _inputs(spark, data_dir)
    root = input_store(inp)
    events_path = posixpath.join(root, "events")
    tables.ensure_batch(inp.events(), events_path, "ad_events")
    return backfill_marginal(spark, events_path, posixpath.join(root, "rollup_marginal_1h_store"), inp.dims(), months)


def metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures and rates for TOTAL and every segment."""
    return rollups.metrics_daily(_inputs(spark, data_dir).labelled())


@detached
def hourly_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per segment and hour, read from the hourly marginal rollup."""
    return rollups.hourly_segment_rates(stored_marginal_1h(_inputs(spark, data_dir)))


def stored_restated_1h(inp: Inputs, before: dt.datetime = SNAPSHOT_CUT) -> DataFrame:
    """Hourly marginals of events before ``before`` under today's labels, built on first use."""
    path = posixpath.join(label_store(inp), "hourly_marginals_restated", f"{before:%Y%m%dT%H%M%S}")

    def build(events: DataFrame) -> DataFrame:
        old = events.where(F.col("event_time") < F.lit(before))
        return rollups.rollup_marginal_1h(label_events(old, inp.dims(), current=True))

    keep_current(inp, path, build, "hour")
    return drops.read_rollup(inp.spark, path).select("dimension", "value", "hour", *MEASURES)


def restate_history(spark: SparkSession, data_dir: str, before: dt.datetime = SNAPSHOT_CUT) -> DataFrame:
    """Hourly marginals of events before ``before`` under today's labels,
    stored apart from the as-of rollup."""
    return stored_restated_1h(_inputs(spark, data_dir), before)


def apply_late_labels(spark: SparkSession, data_dir: str, late_from: dt.datetime = SNAPSHOT_CUT) -> DataFrame:
    """Correct the hourly rollup when the label rows valid from ``late_from`` on arrive
    after their events, and report which traffic changed segment."""
    inp = _inputs(spark, data_dir)
    raw = inp.raw_dimensions()
    known = Dimensions.prepare({name: rows.where(F.col("valid_from") < F.lit(late_from)) for name, rows in raw.items()})
    starts = [rows.where(F.col("valid_from") >= F.lit(late_from)).agg(F.min("valid_from")).first()[0] for rows in raw.values()]
    root = posixpath.join(input_store(inp), "late_labels", f"{late_from:%Y%m%dT%H%M%S}")
    report = posixpath.join(root, "report")
    if not tables.is_complete(spark, report):
        since = min((s.astimezone(dt.timezone.utc) for s in starts if s), default=None)
        tables.refresh_table(apply_labels(inp.events(), known, inp.dims(), since, posixpath.join(root, "rollup")), report)
    return tables.read_table(spark, report)


# ---------------------------------------------------------------- books and expected values

def price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return bk.price_book(inp.events(), inp.dims(), TRAIN_START, TRAIN_END)


def fill_book(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return bk.fill_book(inp.events(), inp.dims(), TRAIN_START, TRAIN_END)


@detached
def expected_revenue_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return Nightly(_inputs(spark, data_dir)).expected_revenue()


@detached
def expected_fills_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return Nightly(_inputs(spark, data_dir)).expected_fills()


@detached
def unbooked_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    return diagnostics.unbooked_traffic(n.events(), n.inputs.dims(), n.price_book(), n.fill_book())


def unmatched_ids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return diagnostics.unmatched_ids_daily(inp.events(), inp.dims())


def dimension_drift(spark: SparkSession, data_dir: str, cut: dt.datetime = SNAPSHOT_CUT) -> DataFrame:
    return diagnostics.dimension_drift(_inputs(spark, data_dir).dims(), cut)


# ---------------------------------------------------------------- detectors and incidents

def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.volume_alerts(detect.daily_requests(_inputs(spark, data_dir).events()))


@detached
def score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Nightly(_inputs(spark, data_dir)).alerts()


def ctr_alerts(spark: SparkSession, data_dir: str, min_impressions: int = 2000, z_min: float = 8.0) -> DataFrame:
    inp = _inputs(spark, data_dir)
    book = cut_lineage(bk.ctr_book(inp.events(), inp.dims(), TRAIN_START, TRAIN_END))
    return detect.ctr_alerts(expected.expected_clicks_1d(inp.events(), inp.dims(), book), min_impressions, z_min=z_min)


@detached
def hourly_scores(spark: SparkSession, data_dir: str, metric: str = "fill_rate", lookback_hours: int = 168) -> DataFrame:
    return detect.hourly_scores(stored_marginal_1h(_inputs(spark, data_dir)), metric, lookback_hours)


@detached
def hourly_breach_episodes(
    spark: SparkSession, data_dir: str, metric: str = "fill_rate", z_min: float = 6.0, min_requests: int = 50
) -> DataFrame:
    """Runs of consecutive hours in which a segment's rate breaks from its own
    trailing week (|z| > z_min on hours with at least ``min_requests``)."""
    rollup = stored_marginal_1h(_inputs(spark, data_dir))
    scores = detect.hourly_scores(rollup, metric)
    busy = rollup.where(F.col("requests") >= min_requests).select("dimension", "value", "hour")
    breaches = scores.join(busy, ["dimension", "value", "hour"], "left_semi").where(F.abs(F.col("z")) > z_min)
    last_hour = rollup.agg(F.max("hour")).first()[0]
    return incidents.hourly_episodes(breaches, last_hour)


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = detect.daily_requests(_inputs(spark, data_dir).events())
    return detect.volume_trend(daily, SERIES_ORIGIN, TRAIN_START, TRAIN_END)


@detached
def collapse_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Nightly(_inputs(spark, data_dir)).incidents()


@detached
def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run: store books, expected values and alerts, return the timeline."""
    return Nightly(_inputs(spark, data_dir)).timeline()


def publish_findings(spark: SparkSession, data_dir: str, run_id: str = "nightly") -> DataFrame:
    """Publish the run's alerts under ``run_id``; other runs stay untouched."""
    n = Nightly(_inputs(spark, data_dir))
    path = posixpath.join(run_store(n.inputs, "published"), "alerts")
    published = n.alerts().withColumn("run_id", F.lit(run_id))
    published.drop("run_id").write.mode("overwrite").parquet(posixpath.join(path, f"run_id={run_id}"))
    out = spark.read.schema(published.schema).parquet(path).where(F.col("run_id") == run_id)
    return out.select("run_id", *detect.ALERT_COLUMNS)


@detached
def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Nightly(_inputs(spark, data_dir)).episodes()


def diagnose_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One finding per incident: the whole segment, or only its crossing with a
    second dimension.  A rerun replaces the stored findings."""
    n = Nightly(_inputs(spark, data_dir))
    root = posixpath.join(run_store(n.inputs, "published"), "findings")
    tables.refresh_table(n.episodes(), posixpath.join(root, "episodes"))
    episodes = tables.read_table(spark, posixpath.join(root, "episodes"))
    first, last = episodes.agg(F.min(F.date_sub("start_day", 7)), F.max("end_day")).first()
    events = n.events().where(bk.in_window(first, last) if first else F.lit(False))
    cells = diagnosis.segment_cells(label_events(events, n.inputs.dims()), episodes.select("dimension", "segment"))
    tables.refresh_table(diagnosis.diagnose(episodes, cells), posixpath.join(root, "diagnosis"))
    return tables.read_table(spark, posixpath.join(root, "diagnosis"))


def daily_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day: its revenue against normal, the factor that moved it, and the
    segment behind that.  A rerun replaces the stored diagnoses."""
    inp = _inputs(spark, data_dir)
    path = posixpath.join(run_store(inp, "published"), "daily_diagnosis")
    tables.refresh_table(diagnose_days(cut_lineage(rollups.daily_from_hourly(stored_marginal_1h(inp)))), path)
    return tables.read_table(spark, path)


#: Deliveries of the sample traffic that cut days in half.
HALF_DAY_DROPS = (
    drops.Drop(until=SNAPSHOT_CUT + dt.timedelta(days=2, hours=12)),
    drops.Drop(SNAPSHOT_CUT + dt.timedelta(days=2, hours=12), SNAPSHOT_CUT + dt.timedelta(days=3, hours=12)),
    drops.Drop(SNAPSHOT_CUT + dt.timedelta(days=3, hours=12), SNAPSHOT_CUT + dt.timedelta(days=4, hours=12)),
    drops.Drop(SNAPSHOT_CUT + dt.timedelta(days=4, hours=12)),
)


def alert_lifecycle(spark: SparkSession, data_dir: str, deliveries: tuple[drops.Drop, ...] = HALF_DAY_DROPS) -> DataFrame:
    """One message whenever an alert opens, changes or is withdrawn as deliveries arrive."""
    inp = _inputs(spark, data_dir)
    ranges = hashlib.sha1(repr(deliveries).encode()).hexdigest()[:12]
    return AlertLedger(inp, deliveries, posixpath.join(input_store(inp), "lifecycle", ranges)).run()


@detached
def onset_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    return find_onsets(stored_marginal_1h(n.inputs), n.episodes())


@detached
def onset_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes in which each rate or price episode began and ended, with their uncertainty."""
    n = Nightly(_inputs(spark, data_dir))
    return minute_breaks(label_events(n.events(), n.inputs.dims()), n.episodes())


@detached
def rank_by_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.rank_by_impact(Nightly(_inputs(spark, data_dir)).episodes())


@detached
def top_outperformers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return detect.top_outperformers(Nightly(_inputs(spark, data_dir)).scores(), k)


@detached
def alert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    return incidents.alert_funnel(n.event_days(), n.alerts(), n.volume_alerts(), n.incidents(), n.timeline())


@detached
def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    daily = rollups.daily_from_hourly(stored_marginal_1h(n.inputs))
    return incidents.incident_impact(n.episodes(), daily, n.expected_fills())


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for the incident timeline.  A rerun replaces them, so no id is sent
    twice and an incident that no longer holds leaves no message behind."""
    n = Nightly(_inputs(spark, data_dir))
    path = posixpath.join(run_store(n.inputs, "published"), "outbox_messages")
    tables.refresh_table(incidents.alert_outbox(n.timeline()), path)
    return tables.read_table(spark, path)


@detached
def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    totals = rollups.daily_from_hourly(stored_marginal_1h(n.inputs)).where(F.col("dim_name") == TOTAL_DIMENSION)
    return incidents.daily_digest(totals, n.episodes(), n.timeline())


@detached
def evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What speaks for and against each explanation of the fill-rate drop, with a
    query per row that computes its value again."""
    return build_evidence(stored_marginal_1h(_inputs(spark, data_dir)), "fill_rate", FILL_WINDOWS)


@detached
def incident_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    first, last = n.incidents().agg(F.min("day"), F.max("day")).first()
    events = n.events().where(bk.in_window(first, last) if first else F.lit(False))
    return incidents.incident_reach_approx(n.incidents(), label_events(events, n.inputs.dims()))


# ---------------------------------------------------------------- root-cause analysis

def live_marginal_1h(inp: Inputs, months: list[str] | None = None) -> DataFrame:
    """The hourly rollup as the event stream has it, ahead of the next nightly run."""
    return read_rollup_store(inp.spark, posixpath.join(_stream_store(inp, "marginal_1h"), "rollup"), months)


@detached
def rca_scan(
    spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, live: bool = False
) -> DataFrame:
    """Rank the dimensions by how concentrated a move is; ``live`` reads the streamed rollup."""
    rollup = live_marginal_1h if live else stored_marginal_1h
    return rca.rca_scan(rollup(_inputs(spark, data_dir), _window_months(win)), metric, win)


def top_segment(rollup_1h: DataFrame, metric: str, win: rca.Windows) -> tuple[str, str] | None:
    """The most concentrated dimension and its segment with the largest total
    effect: the suspect an investigation continues with (one row collected)."""
    scan = rca.rca_scan(rollup_1h, metric, win)
    if metric in ("fill_rate", "render_rate"):
        scan = scan.where(~F.col("dimension").isin(ADVERTISER_DIMENSIONS))
    top = scan.where(F.col("concentration").isNotNull()).orderBy(F.col("concentration").desc(), "dimension").first()
    if top is None:
        return None
    seg = rca.rca_seg(rollup_1h, metric, top["dimension"], win).first()
    return (top["dimension"], seg["segment"]) if seg is not None else None


@detached
def rca_seg(spark: SparkSession, data_dir: str, metric: str = "fill_rate", dim: str | None = "os_version", win: rca.Windows = FILL_WINDOWS) -> DataFrame:
    """Rate/mix split of ``dim``; ``None`` picks the most concentrated dimension."""
    rollup = stored_marginal_1h(_inputs(spark, data_dir), _window_months(win))
    if dim is None:
        suspect = top_segment(rollup, metric, win)
        dim = suspect[0] if suspect else "os_version"
    return rca.rca_seg(rollup, metric, dim, win)


@detached
def scan_verdict(spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, cut: float = 2.0) -> DataFrame:
    return rca.scan_verdict(rca.rca_scan(stored_marginal_1h(_inputs(spark, data_dir), _window_months(win)), metric, win), metric, cut)


@detached
def rca_volume(spark: SparkSession, data_dir: str, win: rca.Windows = rca.Windows("2026-06-16", "2026-06-18", "2026-06-24", "2026-06-24")) -> DataFrame:
    return rca.rca_volume(stored_marginal_1h(_inputs(spark, data_dir), _window_months(win)), win)


def rca_cross(spark: SparkSession, data_dir: str, a: str = "os_version", b: str = "country", metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS) -> DataFrame:
    return rca.rca_cross(_inputs(spark, data_dir).labelled(), a, b, metric, win)


Segment = tuple[str, str]


def _check_segment(
    check: Callable[[DataFrame, Segment], DataFrame], inp: Inputs, segment: Segment | None, metric: str, win: rca.Windows
) -> DataFrame:
    """Run a check on the segment (dimension, value) that the caller names.

    Without one, the segment that moved the metric most is checked; if none
    did, there is nothing to check and the result is empty."""
    if segment is None:
        segment = top_segment(stored_marginal_1h(inp, _window_months(win)), metric, win)
    if segment is None:
        return check(inp.labelled().where(F.lit(False)), ("ad_format", ""))
    return check(inp.labelled(), segment)


def uniformity_check(spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, suspect: Segment | None = None) -> DataFrame:
    """How evenly a change spreads inside the suspect segment."""
    return _check_segment(lambda df, s: rca.uniformity_check(df, s, metric, win), _inputs(spark, data_dir), suspect, metric, win)


def control_compare(spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, vary: str = "os_version", fixed: Segment | None = None) -> DataFrame:
    """Hold the ``fixed`` segment and compare the values of ``vary``.

    By default the most concentrated segment outside ``vary`` is fixed."""
    inp = _inputs(spark, data_dir)
    if fixed is None:
        rollup = stored_marginal_1h(inp, _window_months(win)).where(F.col("dimension") != vary)
        fixed = top_segment(rollup, metric, win)
    if fixed is None:
        return rca.control_compare(inp.labelled().where(F.lit(False)), ("ad_format", ""), vary, metric, win)
    return rca.control_compare(inp.labelled(), fixed, vary, metric, win)


def holdout_check(spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, suspect: Segment | None = None) -> DataFrame:
    """Every segment's change with and without the suspect's traffic."""
    return _check_segment(lambda df, s: rca.holdout_check(df, s, metric, win), _inputs(spark, data_dir), suspect, metric, win)


def bleed_through_check(spark: SparkSession, data_dir: str, metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, cause: Segment | None = None) -> DataFrame:
    """Whether each segment's move is only its overlap with the cause."""
    return _check_segment(lambda df, s: rca.bleed_through_check(df, s, metric, win), _inputs(spark, data_dir), cause, metric, win)


def displacement_check(spark: SparkSession, data_dir: str, dim: str = "ad_format", a: str = "video", b: str = "rewarded", win: rca.Windows = PRICE_WINDOWS) -> DataFrame:
    return rca.displacement_check(_inputs(spark, data_dir).labelled(), dim, a, b, win)


def entity_sweep(spark: SparkSession, data_dir: str, id_col: str = "app_id", metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, k: int = 10) -> DataFrame:
    return rca.entity_sweep(_inputs(spark, data_dir).events(), id_col, metric, win, k)


def entity_findings(
    spark: SparkSession, data_dir: str, id_col: str = "app_id", metric: str = "fill_rate", win: rca.Windows = FILL_WINDOWS, limit: float = 0.05
) -> DataFrame:
    """Every app's or advertiser's own change, with a limit on the share of false findings."""
    return find_entities(_inputs(spark, data_dir).events(), id_col, metric, win, limit)


def lmdi_attribution(spark: SparkSession, data_dir: str, win: rca.Windows = FILL_WINDOWS, segment: tuple[str, str] | None = None) -> DataFrame:
    inp = _inputs(spark, data_dir)
    ev = inp.events() if segment is None else inp.labelled()
    return rca.lmdi_attribution(ev, win, segment)


def attribution_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    return rca.attribution_1d(_inputs(spark, data_dir).events())


@detached
def mix_adjusted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rca.mix_adjusted_gap(Nightly(_inputs(spark, data_dir)).expected_revenue(), TRAIN_START, TRAIN_END)


def drill_down(spark: SparkSession, data_dir: str, win: rca.Windows = FILL_WINDOWS, depth: int = 2) -> DataFrame:
    return rca.drill_down(_inputs(spark, data_dir).labelled(), win, depth)


def latest_windows(inp: Inputs, test_days: int = 2, base_days: int = 7) -> rca.Windows:
    """The last dates with events against the dates before them."""
    last = inp.events().agg(F.to_date(F.max("event_time"))).first()[0] or dt.date(1970, 1, 1)
    test = last - dt.timedelta(days=test_days - 1)
    dates = (test - dt.timedelta(days=base_days), test - dt.timedelta(days=1), test, last)
    return rca.Windows(*[d.isoformat() for d in dates])


def cause_search(spark: SparkSession, data_dir: str, metric: str = "ecpm", win: rca.Windows | None = None, k: int = 5) -> DataFrame:
    """The label combinations, up to three dimensions deep, behind a metric's move
    (default: of the last two dates against the week before)."""
    inp = _inputs(spark, data_dir)
    return search_causes(inp.labelled(), metric, win or latest_windows(inp), k)


# ---------------------------------------------------------------- baseline diagnostics

@detached
def compare_baselines(spark: SparkSession, data_dir: str, win: rca.Windows = rca.Windows("2026-06-29", "2026-07-05", "2026-07-06", "2026-07-10")) -> DataFrame:
    """Base window before the relabelling, test window after it."""
    inp = _inputs(spark, data_dir)
    as_of = stored_marginal_1h(inp, _window_months(win))
    compared = inp.events().where(win.in_base_time("event_time") | win.in_test_time("event_time"))
    restated = rollups.rollup_marginal_1h(label_events(compared, inp.dims(), current=True))
    return diagnostics.compare_baselines(as_of, restated, win)


def driver_discovery(spark: SparkSession, data_dir: str, metric: str = "fill_rate") -> DataFrame:
    inp = _inputs(spark, data_dir)
    train = bk.training_window(inp.events(), TRAIN_START, TRAIN_END)
    return diagnostics.driver_discovery(label_events(train, inp.dims()), metric)


def select_book_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dimensions each rate book should be keyed on, by the error on left-out weeks."""
    inp = _inputs(spark, data_dir)
    train = bk.training_window(inp.events(), TRAIN_START, TRAIN_END)
    return choose_drivers(attach_labels(attach_labels(train, inp.dims(), "apps"), inp.dims(), "geo_devices"))


@detached
def validate_book(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir))
    lo, hi = dt.date.fromisoformat(TRAIN_START), dt.date.fromisoformat(TRAIN_END)
    trained = F.col("day").between(F.lit(lo), F.lit(hi)) & is_weekday("day")
    return diagnostics.validate_book(n.expected_fills(), n.expected_revenue(), ~trained)


def baseline_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return diagnostics.baseline_contamination(inp.events(), inp.dims(), TRAIN_START, TRAIN_END)


@detached
def model_gap_check(
    spark: SparkSession, data_dir: str, z_gap: float = 3.0, min_days: int = 5, min_requests: int = 5000, min_impressions: int = 2000
) -> DataFrame:
    n = Nightly(_inputs(spark, data_dir), min_requests=min_requests, min_impressions=min_impressions)
    return detect.model_gap_check(n.scores(), z_gap, min_days)


# ---------------------------------------------------------------- forecast band

def _series(inp: Inputs) -> DataFrame:
    return forecast.build_series(rollups.with_rates(rollups.daily_from_hourly(stored_marginal_1h(inp))))


def _comparable_daily(inp: Inputs) -> DataFrame:
    """Daily marginals in which relabelling moves neither traffic nor rates."""
    cut, as_of = F.lit(SNAPSHOT_CUT), stored_marginal_1h(inp)
    past = forecast.comparable_history(
        rollups.daily_from_hourly(stored_restated_1h(inp)), rollups.daily_from_hourly(as_of.where(F.col("hour") < cut))
    )
    return past.unionByName(rollups.daily_from_hourly(as_of.where(F.col("hour") >= cut)))


def build_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(_inputs(spark, data_dir))


def trailing_weekday_median(spark: SparkSession, data_dir: str, weeks: int = 3) -> DataFrame:
    return forecast.trailing_weekday_median(_series(_inputs(spark, data_dir)), weeks)


def _band(inp: Inputs) -> DataFrame:
    series = cut_lineage(forecast.build_series(rollups.with_rates(_comparable_daily(inp))))
    lo, hi = dt.date.fromisoformat(TRAIN_START), dt.date.fromisoformat(TRAIN_END)
    return forecast.forecast_band(series, F.col("day").between(F.lit(lo), F.lit(hi)))


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _band(_inputs(spark, data_dir))


def _scored(inp: Inputs, run_id: str = "forecast") -> DataFrame:
    return cut_lineage(forecast.score_forecast(_band(inp), run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)))


def score_forecast(spark: SparkSession, data_dir: str, run_id: str = "forecast") -> DataFrame:
    return _scored(_inputs(spark, data_dir), run_id)


def gate_anomalies(spark: SparkSession, data_dir: str, min_requests: int = 5000, min_share: float = 0.005) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return forecast.gate_anomalies(_scored(inp), _comparable_daily(inp), min_requests, min_share)


def top_anomalies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return forecast.top_anomalies(_scored(_inputs(spark, data_dir)), k)


def suppress_inherited(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    scored = _scored(inp)
    hierarchy = forecast.segment_hierarchy(inp.dims().current("geo_devices"), scored.select("dim_name", "dim_value"))
    return forecast.suppress_inherited(scored, hierarchy)


def seasonality_ruleout(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.seasonality_ruleout(_band(_inputs(spark, data_dir)))


def cross_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    scored = _scored(inp)
    medians = forecast.trailing_weekday_median(scored.select("day", *forecast.SERIES_KEY, "y"))
    return forecast.cross_check_alerts(scored, medians)


def own_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request forecasts that add up over all segments, and what each segment's parent does not explain."""
    inp = _inputs(spark, data_dir)
    band = cut_lineage(_band(inp))
    hierarchy = forecast.segment_hierarchy(inp.dims().current("geo_devices"), band.select("dim_name", "dim_value"))
    return reconcile_forecast(band, hierarchy)


def forecast_alerts(spark: SparkSession, data_dir: str, run_id: str = "forecast") -> DataFrame:
    """Ranked forecast alerts, at most one of which fires per day.

    The forecasts and one message per firing alert are stored under the run id;
    running it again replaces both."""
    inp = _inputs(spark, data_dir)
    root = posixpath.join(run_store(inp, "published"), "forecasts", f"run_id={run_id}")
    tables.refresh_table(_scored(inp, run_id), posixpath.join(root, "scores"))
    scored = tables.read_table(spark, posixpath.join(root, "scores"))
    gated = forecast.gate_anomalies(scored, _comparable_daily(inp))
    hierarchy = forecast.segment_hierarchy(inp.dims().current("geo_devices"), scored.select("dim_name", "dim_value"))
    medians = forecast.trailing_weekday_median(scored.select("day", *forecast.SERIES_KEY, "y"))
    alerts = forecast.rank_alerts(
        gated, forecast.suppress_inherited(scored, hierarchy), forecast.cross_check_alerts(scored, medians)
    )
    tables.refresh_table(alerts, posixpath.join(root, "alerts"))
    alerts = tables.read_table(spark, posixpath.join(root, "alerts"))
    tables.refresh_table(forecast.trigger_messages(alerts), posixpath.join(root, "triggers"))
    return alerts


# ---------------------------------------------------------------- new data drops

def score_new_batch(spark: SparkSession, data_dir: str, drop_start: dt.datetime = SNAPSHOT_CUT) -> DataFrame:
    """Append the drop of events from ``drop_start`` on and return its incident timeline.

    The drop joins the event store as a batch of its own and the hourly rollup is
    brought up to date.  Only the drop's events are scored, with books learned on
    the history before; what was expected earlier is read from the store."""
    inp = _inputs(spark, data_dir)
    name, deliveries = f"drop-{drop_start:%Y%m%dT%H%M%S}", (drops.Drop(until=drop_start), drops.Drop(drop_start))
    tables.store_events(deliveries[1].rows(inp.events()), posixpath.join(run_store(inp, "store"), "drops"), name)
    stored_marginal_1h(inp)
    ledger = AlertLedger(inp, deliveries, posixpath.join(input_store(inp), "lifecycle", name))
    return ledger.timeline(2).where(F.col("day") >= F.lit(drop_start.date()))


# ---------------------------------------------------------------- streaming

def _stream_store(inp: Inputs, name: str) -> str:
    return posixpath.join(run_store(inp, "streams"), name)


def _landing(inp: Inputs, max_files_per_trigger: int | None = None) -> DataFrame:
    from faultline.streaming.rollups import file_stream, single_file_glob

    return file_stream(inp.spark, single_file_glob(tables.table_path(inp.data_dir, "ad_events")), max_files_per_trigger)


def stream_totals_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute totals kept current from the ad-request stream."""
    from faultline.streaming import rollups as st

    inp = _inputs(spark, data_dir)
    return st.stream_totals_1m(_landing(inp), _stream_store(inp, "totals_1m"))


def stream_marginal_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly marginal rollup kept current from the stream."""
    from faultline.streaming import rollups as st

    inp = _inputs(spark, data_dir)
    return st.stream_marginal_1h(_landing(inp), inp.dims(), _stream_store(inp, "marginal_1h"))


def stream_os_country_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OS version x country rollup kept current from the stream."""
    from faultline.streaming import rollups as st

    inp = _inputs(spark, data_dir)
    return st.stream_pair_1h(_landing(inp), inp.dims(), _stream_store(inp, "os_country_1h"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts rescored for every day a micro-batch touches, books learned once."""
    from faultline.streaming import rollups as st

    inp = _inputs(spark, data_dir)
    n, store = Nightly(inp), _stream_store(inp, "alerts")
    # The sums of earlier batches rest on these books, so a restart must find the same ones.
    books = [(posixpath.join(store, "books", name), learn) for name, learn in (("price", n.price_book), ("fill", n.fill_book))]
    for path, learn in books:
        if not tables.is_complete(spark, path):
            tables.refresh_table(learn(), path)
    price, fill = (tables.read_table(spark, path) for path, _ in books)
    return st.stream_alerts(_landing(inp), inp.dims(), price, fill, store)
