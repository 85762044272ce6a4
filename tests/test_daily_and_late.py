"""Daily diagnosis against a plain walk over the days; alert messages and late labels by their laws."""

import datetime as dt
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.operators import daily, rollups
from faultline.plans import jobs, lifecycle
from faultline.plans.drops import Drop
from faultline.plans.inputs import Inputs
from faultline.schemas import ADVERTISER_DIMENSIONS, MEASURES

from .conftest import data_dir

TERMS = {"fill_rate": ("fills", "requests", 1), "render_rate": ("impressions", "fills", 1), "price": ("revenue", "impressions", 1000)}


def rate(rows, factor):
    num, den, scale = TERMS[factor]
    total = sum(r[den] for r in rows)
    return scale * sum(r[num] for r in rows) / total if total else None


def explain(day, base, sums, factor):
    """The most concentrated dimension, its segment with the largest effect, and that effect's share."""
    best = []
    for dim in {d for _, d, _ in sums} - {"TOTAL"} - (set() if factor == "price" else set(ADVERTISER_DIMENSIONS)):
        values = {v for _, d, v in sums if d == dim}
        cells = {v: ([sums[b, dim, v] for b in base if (b, dim, v) in sums], [sums[day, dim, v]] if (day, dim, v) in sums else []) for v in values}
        cells = {v: c for v, c in cells.items() if None not in (rate(c[0], factor), rate(c[1], factor))}
        every = [[row for c in cells.values() for row in c[i]] for i in (0, 1)]
        den = TERMS[factor][1]
        move = rate(every[1], factor) - rate(every[0], factor)
        spread, effects = 0.0, []
        for v, c in cells.items():
            weight = sum(sum(r[den] for r in c[i]) / sum(r[den] for r in every[i]) for i in (0, 1)) / 2
            change = rate(c[1], factor) - rate(c[0], factor)
            spread += weight * (change - move) ** 2
            effects.append((-abs(weight * change), v, weight * change / move))
        best.append((-math.sqrt(spread) / abs(move), dim, *min(effects)[1:]))
    return min(best)[1:]


def test_daily_diagnosis_equals_a_walk_over_the_days(spark):
    table = rollups.daily_from_hourly(jobs.stored_marginal_1h(Inputs(spark, data_dir("sf0.01")))).cache()
    sums = {(r["day"], r["dim_name"], r["dim_value"]): r.asDict() for r in table.collect()}
    days = sorted(d for d, dim, _ in sums if dim == "TOTAL")
    got = {r["day"]: r for r in daily.diagnose_days(table).collect()}
    for day in days:
        base = [b for b in days if 1 <= (day - b).days <= 14 and (b.weekday() < 5) == (day.weekday() < 5)]
        assert (day in got) == bool(base)
        if not base:
            continue
        row, total = got[day], sums[day, "TOTAL", "all"]
        levels = {"requests": [sums[b, "TOTAL", "all"]["requests"] for b in base]}
        levels |= {f: [rate([sums[b, "TOTAL", "all"]], f) / TERMS[f][2] for b in base] for f in TERMS}
        usual = {f: statistics.median(v) for f, v in levels.items()}
        expected, revenue = math.prod(usual.values()), total["revenue"]
        now = {"requests": total["requests"]} | {f: rate([total], f) / TERMS[f][2] for f in TERMS}
        mean = (revenue - expected) / math.log(revenue / expected)
        parts = {f: mean * math.log(now[f] / usual[f]) for f in usual}
        factor = max(parts, key=lambda f: abs(parts[f]))
        assert (row["revenue"], row["expected"], row["contribution"]) == pytest.approx((revenue, expected, parts[factor]))
        assert row["factor"] == factor
        if factor == "requests":
            assert row["dimension"] is row["segment"] is row["segment_share"] is None
        else:
            dim, segment, share = explain(day, base, sums, factor)
            assert (row["dimension"], row["segment"]) == (dim, segment) and row["segment_share"] == pytest.approx(share)


def test_days_without_revenue_name_no_factor(spark):
    """Made-up days: ten normal ones, then one on which nothing was shown."""
    rows = [(dt.date(2026, 6, d), "TOTAL", "all", 100, 80, 60 if d < 12 else 0, 1, 5.0 if d < 12 else 0.0) for d in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)]
    table = spark.createDataFrame(rows, "day date, dim_name string, dim_value string, " + ", ".join(f"{m} {'double' if m == 'revenue' else 'long'}" for m in MEASURES))
    last = daily.diagnose_days(table).where("day = '2026-06-12'").first()
    assert (last["revenue"], last["expected"]) == (0.0, pytest.approx(5.0)) and last["factor"] is last["contribution"] is last["dimension"] is None


def test_a_delivery_that_clears_an_alert_withdraws_it_once(spark, tmp_path):
    """The second half of a day brings the requests that the first half lacked."""
    noon = dt.datetime(2026, 7, 8, 12, tzinfo=dt.timezone.utc)
    inp, store = Inputs(spark, data_dir("sf0.01")), str(tmp_path / "alerts")
    first = lifecycle.AlertLedger(inp, (Drop(until=noon),), store).run().collect()
    assert ("opened", dt.date(2026, 7, 8), "requests") in {(r["message"], r["day"], r["metric"]) for r in first}
    files = {f: os.path.getmtime(f) for f in map(str, tmp_path.rglob("*.parquet"))}
    # A new session goes on with the same store: what was sent stays as it is.
    for _ in range(2):
        both = lifecycle.AlertLedger(inp, (Drop(until=noon), Drop(noon)), store).run().collect()
        assert sorted(r for r in both if r["drop_no"] == 1) == sorted(first)
        assert [r["metric"] for r in both if r["message"] == "withdrawn" and r["day"] == dt.date(2026, 7, 8)] == ["requests"]
    assert all(os.path.getmtime(f) == t for f, t in files.items())


def test_messages_between_two_states(spark):
    """Made-up alerts: a stays, b changes its value, c goes, d comes."""
    def state(rows):
        return spark.createDataFrame([(i, dt.date(2026, 7, 1), "ecpm", "country", i, x, s) for i, x, s in rows], "alert_id string, day date, metric string, dimension string, segment string, observed double, severity string")

    before, after = state([("a", None, "P1"), ("b", 1.0, "P1"), ("c", 1.0, "P2")]), state([("a", None, "P1"), ("b", 2.0, "P1"), ("d", 1.0, "P3")])
    assert sorted((r["alert_id"], r["message"], r["observed"]) for r in lifecycle.messages(before, after).collect()) == [
        ("b", "changed", 2.0), ("c", "withdrawn", 1.0), ("d", "opened", 1.0)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_labels_explain_the_change_of_the_rollup(spark, tmp_path, scale):
    from faultline.operators.enrich import Dimensions
    from faultline.plans.drops import read_rollup
    from faultline.plans.late_labels import apply_labels

    inp, path = Inputs(spark, data_dir(scale)), str(tmp_path / "rollup")
    cut = jobs.SNAPSHOT_CUT
    known = Dimensions.prepare({name: rows.where(F.col("valid_from") < F.lit(cut)) for name, rows in inp.raw_dimensions().items()})

    def totals(loads):
        rows = read_rollup(spark, path, loads).groupBy(F.to_date("hour").alias("day"), "dimension", "value").agg(F.sum("requests")).collect()
        return defaultdict(int, {tuple(r)[:3]: r[3] for r in rows})

    moved = sorted(apply_labels(inp.events(), known, inp.dims(), cut, path).collect())
    before, after = totals([0]), totals([0, 1])
    full = rollups.rollup_marginal_1h(inp.labelled()).groupBy(F.to_date("hour"), "dimension", "value").agg(F.sum("requests")).collect()
    assert after == {tuple(r)[:3]: r[3] for r in full}
    change = Counter()
    for r in moved:
        assert r["dimension"] != "ad_format" and "UNFILLED" not in (r["old_value"], r["new_value"]) and r["day"] >= cut.date()
        change[r["day"], r["dimension"], r["new_value"]] += r["requests"]
        change[r["day"], r["dimension"], r["old_value"]] -= r["requests"]
    assert moved and all(after[key] - before[key] == change[key] for key in {*before, *after, *change})
    again = sorted(apply_labels(inp.events(), known, inp.dims(), cut, path).collect())
    assert [r[:5] for r in again] == [r[:5] for r in moved] and totals([0, 1]) == after
