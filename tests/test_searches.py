"""Searches over label combinations against brute force on made-up labelled events."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultline.operators.causes import cause_dimensions, search_causes
from faultline.operators.drivers import select_book_drivers
from faultline.operators.rca import Windows
from faultline.schemas import DIMENSIONS

WIN = Windows("2026-07-01", "2026-07-02", "2026-07-03", "2026-07-03")


def made_up_events(n, seed, days, values=3):
    draw = np.random.default_rng(seed)
    rows = pd.DataFrame({d: draw.choice([f"{d[:2]}{i}" for i in range(values)], n) for d in DIMENSIONS})
    rows["event_time"] = [dt.datetime(2026, 7, 1) + dt.timedelta(days=int(d), hours=5) for d in draw.integers(0, days, n)]
    rows["is_filled"] = (draw.random(n) < 0.8).astype(int)
    rows["is_impression"] = rows["is_filled"] * (draw.random(n) < 0.9)
    rows["revenue"] = rows["is_impression"] * draw.integers(1, 5, n) / 1000
    return rows


def labelled(spark, rows):
    return spark.createDataFrame(rows).withColumns({c: F.col(c).cast("tinyint") for c in ("is_filled", "is_impression")})


def brute_causes(rows, k, dims):
    """Try every combination of one to three labels, one after the other."""
    test = rows["event_time"] >= dt.datetime(2026, 7, 3)
    found = []
    while len(found) < k:
        sums = {}
        for n in (1, 2, 3):
            for chosen in itertools.combinations(dims, n):
                for values, part in rows.groupby(list(chosen)):
                    sums[tuple(sorted(f"{d}={v}" for d, v in zip(chosen, values)))] = part.index
        best = []
        for labels, index in sums.items():
            inside = rows.index.isin(index)
            den, num, late = rows["is_impression"], 1000 * rows["revenue"], test[rows.index]
            d = [[den[side & when].sum() for when in (~late, late)] for side in (inside, ~inside)]
            if min(min(d)) > 0:
                r = [[num[side & when].sum() / d[i][j] for j, when in enumerate((~late, late))] for i, side in enumerate((inside, ~inside))]
                share = (d[0][0] / (d[0][0] + d[1][0]) + d[0][1] / (d[0][1] + d[1][1])) / 2
                change_in, change_out = r[0][1] - r[0][0], r[1][1] - r[1][0]
                score = share * (1 - share) * (change_in - change_out) ** 2
                best.append((-round(score, 9), -round(abs(change_in), 9), len(labels), labels, r[0], change_out))
        if not best:
            break
        top = min(best)
        found.append((list(top[3]), *top[4], top[5], -top[0]))
        rows = rows.drop(sums[top[3]])
    return found


def test_cause_search_equals_brute_force(spark):
    rows = made_up_events(250, 1, 3, values=2)
    got = search_causes(labelled(spark, rows), "ecpm", WIN, k=3).collect()
    want = brute_causes(rows, 3, DIMENSIONS)
    assert [r.cause_rank for r in got] == [1, 2, 3] and [r.labels for r in got] == [w[0] for w in want]
    for r, w in zip(got, want):
        assert (r.baseline, r.observed, r.change_out, r.score) == pytest.approx(w[1:], rel=1e-6, abs=1e-8)


def test_a_fault_in_a_three_way_crossing_is_found(spark):
    """Made-up fills that fail in one crossing only; its single segments fall by a ninth of that."""
    rows = made_up_events(30_000, 2, 3)
    hit = (rows["os_version"] == "os1") & (rows["country"] == "co2") & (rows["ad_format"] == "ad0") & (rows["event_time"] >= dt.datetime(2026, 7, 3))
    rows.loc[hit, ["is_filled", "is_impression"]] = 0
    first = search_causes(labelled(spark, rows), "fill_rate", WIN, k=1).first()
    assert first.labels == ["ad_format=ad0", "country=co2", "os_version=os1"] and first.observed == 0 and abs(first.change_out) < 0.02
    assert "vertical" not in cause_dimensions("fill_rate")


def test_cause_search_without_events(spark):
    assert search_causes(labelled(spark, made_up_events(5, 1, 3)).limit(0), "ecpm", WIN).count() == 0


def brute_error(rows, dims):
    total = 0.0
    for week in rows["week"].unique():
        mine, others = rows[rows["week"] == week], rows[rows["week"] != week]
        known = others.groupby(dims)["y"].mean() if dims else {}
        for row in mine.itertuples():
            key = tuple(getattr(row, d) for d in dims)
            guess = known.get(key if len(key) > 1 else key[0] if key else None, others["y"].mean())
            total += (row.y - guess) ** 2
    return total / len(rows)


def test_driver_selection_equals_brute_force(spark):
    """Made-up fill rates that depend on two dimensions."""
    dims = ["ad_format", "category", "publisher_tier", "region"]
    rows = made_up_events(700, 3, 28)
    odds = 0.2 + 0.3 * (rows["publisher_tier"] == "pu1") + 0.4 * (rows["ad_format"] == "ad2")
    rows["is_filled"] = (np.random.default_rng(5).random(len(rows)) < odds).astype(int)
    rows["is_impression"] *= rows["is_filled"]
    got = select_book_drivers(labelled(spark, rows), dims).where("metric = 'fill_rate'").orderBy("step").collect()
    rows["y"], rows["week"] = rows["is_filled"], rows["event_time"].dt.isocalendar().week
    chosen, last = [], brute_error(rows, [])
    while len(chosen) < len(dims):
        error, dim = min((brute_error(rows, [*chosen, d]), d) for d in dims if d not in chosen)
        if error >= last:
            break
        chosen.append(dim)
        step = got[len(chosen) - 1]
        assert (step.step, step.dimension) == (len(chosen), dim)
        assert (step.error, step.gain_pct) == pytest.approx((error, 100 * (1 - error / last)), rel=1e-6)
        last = error
    assert len(got) == len(chosen) and set(chosen[:2]) == {"ad_format", "publisher_tier"}
