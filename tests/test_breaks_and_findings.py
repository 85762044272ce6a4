"""Faults dated to the minute, and findings among many ids, on made-up events."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.operators.breaks import minute_breaks
from faultline.operators.rca import Windows
from faultline.operators.sweep import entity_findings, two_sided_p, within_false_share
from faultline.schemas import DIMENSIONS

START = dt.datetime(2026, 7, 1)
WIN = Windows("2026-07-01", "2026-07-01", "2026-07-02", "2026-07-02")
EPISODES = "metric string, dimension string, segment string, start_day date, end_day date"


def fault(spark, broken, hours, every=10):
    """Made-up requests, one per ``every`` seconds; fills fail nine times in ten within ``broken`` minutes."""
    at = np.arange(0, hours * 3600, every)
    draw = np.random.default_rng(4).random(len(at))
    inside = (at >= broken[0] * 60) & (at < broken[1] * 60)
    rows = pd.DataFrame({"event_time": [START + dt.timedelta(seconds=int(s)) for s in at], "is_filled": (draw < np.where(inside, 0.1, 0.9)).astype(int)})
    rows["is_impression"], rows["revenue"] = rows["is_filled"], rows["is_filled"] * 0.002
    return spark.createDataFrame(rows).withColumns({d: F.lit("x") for d in DIMENSIONS})


def episode(spark, first, last, dimension="country", metric="fill_rate"):
    return spark.createDataFrame([(metric, dimension, "x", dt.date(2026, 7, first), dt.date(2026, 7, last))], EPISODES)


@pytest.mark.parametrize("begin, end, first, last", [(1440 + 601, 1440 + 877, 2, 2), (1440 + 1201, 4320 + 33, 2, 4)])
def test_a_fault_is_dated_to_the_minute(spark, begin, end, first, last):
    row = minute_breaks(fault(spark, (begin, end), 120), episode(spark, first, last)).collect()
    assert len(row) == 1
    row, minute = row[0], dt.timedelta(minutes=1)
    for name, planted in (("onset", begin), ("recovery", end)):
        want = START + planted * minute
        assert abs(row[name] - want) <= minute
        assert row[f"{name}_from"] <= want <= row[f"{name}_to"] and row[f"{name}_to"] - row[f"{name}_from"] <= 3 * minute
    assert abs(row.base_level - 0.9) < 0.02 and abs(row.incident_level - 0.1) < 0.05


def test_a_fault_that_lasts_has_no_recovery(spark):
    row = minute_breaks(fault(spark, (2000, 9999), 48), episode(spark, 2, 2)).first()
    assert row.onset == START + dt.timedelta(minutes=2000) and row.recovery is None


def test_no_break_without_a_change(spark):
    events = fault(spark, (0, 0), 72)
    assert minute_breaks(events, episode(spark, 2, 2, metric="ecpm")).count() == 0
    assert minute_breaks(events, episode(spark, 2, 2).limit(0)).count() == 0
    assert minute_breaks(events.limit(0), episode(spark, 2, 2)).count() == 0


def apps(spark, seed, fallen=(), n=300, each=200):
    """Made-up requests of ``n`` apps on two days; fill rates differ by app and all fall by a tenth."""
    draw = np.random.default_rng(seed)
    app = np.repeat(np.arange(n), 2 * each)
    late = np.tile(np.arange(2 * each) >= each, n)
    odds = (0.4 + 0.5 * draw.random(n))[app] * np.where(late, 0.9, 1.0) * np.where(late & np.isin(app, fallen), 0.5, 1.0)
    rows = pd.DataFrame({"app_id": [f"a{i}" for i in app], "event_time": np.where(late, START + dt.timedelta(days=1), START), "is_filled": (draw.random(len(app)) < odds).astype(int)})
    rows["event_time"] = pd.to_datetime(rows["event_time"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    return spark.createDataFrame(pa.Table.from_pandas(rows))


def test_random_apps_give_no_finding_and_fallen_apps_do(spark):
    noisy = sum(entity_findings(apps(spark, seed), "app_id", "fill_rate", WIN).where("is_finding").count() > 0 for seed in range(8))
    assert noisy <= 1
    found = entity_findings(apps(spark, 9, fallen=(3, 77)), "app_id", "fill_rate", WIN)
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == 300 and {i for i, r in rows.items() if r.is_finding} >= {"a3", "a77"}
    assert sum(r.is_finding for r in rows.values()) <= 3
    assert all(abs(r.own_change) <= abs(r.r1 - r.expected) for r in rows.values())
    assert rows["a3"].own_change < -0.1


def test_ids_with_little_traffic_are_listed_but_not_judged(spark):
    rows = entity_findings(apps(spark, 1, n=4, each=20), "app_id", "fill_rate", WIN).collect()
    assert len(rows) == 4 and all(r.p is None and not r.is_finding for r in rows)
    assert entity_findings(apps(spark, 1, n=4, each=20).limit(0), "app_id", "fill_rate", WIN).count() == 0


def test_p_values_and_their_cut_equal_brute_force(spark):
    z = [0.0, 0.3, -1.0, 1.96, -3.5, 6.0, 12.0, 37.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in z], "z double").select(two_sided_p(F.col("z"))).collect()]
    assert got == pytest.approx([max(math.erfc(abs(x) / 2**0.5), 1e-300) for x in z], rel=1e-6)
    draw = np.random.default_rng(2)
    for strong in (0, 5, 60):
        p = sorted([*draw.random(200), *(draw.random(strong) ** 6), 0.01, 0.01])
        cut = max((x for i, x in enumerate(p) if x * len(p) <= 0.1 * sum(y <= x for y in p)), default=-1)
        table = spark.createDataFrame([(float(x),) for x in p] + [(None,)], "p double")
        assert within_false_share(table, 0.1).where("is_finding").count() == sum(x <= cut for x in p)
