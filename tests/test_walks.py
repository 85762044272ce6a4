"""Drill-down and incident hours on small made-up traffic with known answers."""

import datetime as dt

import pytest

from faultline.operators import onset, rca
from faultline.schemas import DIMENSIONS

WIN = rca.Windows("2026-06-01", "2026-06-01", "2026-06-02", "2026-06-02")


def day(n, hour=0):
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n - 1, hours=hour)


def test_drill_down_follows_the_fault_to_its_cell(spark):
    """Four equal cells fill half of 20 requests; on day 2 one of them fills 2.

    Revenue falls from 40 to 32 cents, all of it through the fill rate (0.5 to
    0.4).  Category and country explain it equally well, so the name decides;
    within that category the other one is left."""
    labels = dict.fromkeys(DIMENSIONS, "same")
    rows = []
    for n in (1, 2):
        for category in "xy":
            for country in ("DE", "FR"):
                fills = 2 if (n, category, country) == (2, "x", "DE") else 10
                for i in range(20):
                    filled = int(i < fills)
                    cell = labels | {"category": category, "country": country}
                    rows.append((day(n, 12), *cell.values(), filled, filled, 0, 0.01 * filled))
    schema = "event_time timestamp, " + ", ".join(f"{d} string" for d in DIMENSIONS)
    events = spark.createDataFrame(rows, schema + ", is_filled int, is_impression int, is_click int, revenue double")
    one, two = rca.drill_down(events, WIN).collect()
    assert (one.level, one.factor, one.dimension, one.segment) == (1, "fill_rate", "category", "x")
    assert (two.level, two.factor, two.dimension, two.segment) == (2, "fill_rate", "country", "DE")
    assert one.contribution == pytest.approx(-0.08) and two.contribution == pytest.approx(-0.08)
    # Half of the traffic lost 0.2; then half of that category lost 0.4.
    assert one.total_effect == pytest.approx(-0.1) and two.total_effect == pytest.approx(-0.2)


def test_onset_tells_a_step_from_a_drift(spark):
    """Fill rate 0.8 until day 3; then 0.4 from six o'clock on, or 0.02 less every hour."""
    rows = []
    for n in range(1, 6):
        for hour in range(24):
            step = 400 if n == 3 and hour >= 6 else 800
            drift = 800 - 20 * (hour + 1) if n == 3 else 800
            rows += [("country", "DE", day(n, hour), 1000, step, step, 0.0), ("country", "FR", day(n, hour), 1000, drift, drift, 0.0)]
    rollup = spark.createDataFrame(rows, "dimension string, value string, hour timestamp, requests long, fills long, impressions long, revenue double")
    third = day(3).date()
    episodes = spark.createDataFrame(
        [("fill_rate", "country", c, third, third) for c in ("DE", "FR")],
        "metric string, dimension string, segment string, start_day date, end_day date",
    )
    found = {r.segment: r for r in onset.onset_recovery(rollup, episodes).selectExpr("*", "hour(onset_hour) AS began", "day(recovery_hour) AS over").collect()}
    assert {s: r.shape for s, r in found.items()} == {"DE": "step", "FR": "drift"}
    assert (found["DE"].began, found["DE"].over, found["DE"].before_onset, found["DE"].at_onset) == (6, 4, 0.8, 0.4)
