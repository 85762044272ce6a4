"""Forecasts that add up, against a direct solution of the same least squares."""

import datetime as dt

import numpy as np
import pytest

from faultline.operators.reconcile import reconcile_forecast

DAY = dt.date(2026, 7, 1)
#: Made-up segments: two regions with two countries each, and three formats.
PARENTS = {
    ("region", "A"): ("TOTAL", "all"), ("region", "B"): ("TOTAL", "all"),
    ("country", "a1"): ("region", "A"), ("country", "a2"): ("region", "A"), ("country", "b1"): ("region", "B"), ("country", "b2"): ("region", "B"),
    ("ad_format", "x"): ("TOTAL", "all"), ("ad_format", "y"): ("TOTAL", "all"), ("ad_format", "z"): ("TOTAL", "all"),
}
NODES = [("TOTAL", "all"), *PARENTS]
BAND = "day date, dim_name string, dim_value string, metric string, y double, yhat double, yhat_upper double"


def reconcile(spark, y, yhat, half):
    rows = [(DAY, *n, "requests", float(a), float(b), None if h is None else float(b + h)) for n, a, b, h in zip(NODES, y, yhat, half)]
    rows += [(DAY, "TOTAL", "all", "ecpm", 1.0, 1.0, 2.0), (DAY, "country", "unknown", "requests", 5.0, 4.0, 6.0)]
    hierarchy = spark.createDataFrame([(*c, *p) for c, p in PARENTS.items()], "dim_name string, dim_value string, parent_name string, parent_value string")
    return {(r.dim_name, r.dim_value): r for r in reconcile_forecast(spark.createDataFrame(rows, BAND), hierarchy).collect()}


def test_forecasts_add_up_and_equal_the_direct_solution(spark):
    draw = np.random.default_rng(1)
    yhat, half = draw.uniform(50, 200, len(NODES)), draw.uniform(1, 20, len(NODES))
    got = reconcile(spark, yhat, yhat, [*half[:-1], None])
    half[-1] = yhat[-1]
    sums = np.zeros((4, len(NODES)))
    for i, (dim, parent) in enumerate([("region", NODES[0]), ("ad_format", NODES[0]), ("country", ("region", "A")), ("country", ("region", "B"))]):
        sums[i, NODES.index(parent)] = -1
        sums[i, [j for j, n in enumerate(NODES) if n[0] == dim and PARENTS[n] == parent]] = 1
    v = np.diag(half**2)
    want = yhat - v @ sums.T @ np.linalg.solve(sums @ v @ sums.T, sums @ yhat)
    assert [got[n].reconciled for n in NODES] == pytest.approx(list(want), rel=1e-9)
    assert len(got) == len(NODES) + 1 and got["country", "unknown"].reconciled == 4.0


def test_a_child_is_judged_by_what_its_parent_does_not_explain(spark):
    """Made-up loss of half of region A, alike in both countries, and a switch between formats."""
    yhat = [400, 200, 200, 100, 100, 100, 100, 100, 100, 200]
    got = reconcile(spark, [300, 100, 200, 50, 50, 100, 100, 20, 130, 150], yhat, [5] * 10)
    own = {n for n, r in got.items() if r.is_own}
    assert own == {("TOTAL", "all"), ("region", "A"), ("region", "B"), ("ad_format", "x"), ("ad_format", "y")}
    assert got["country", "a1"].own_gap == pytest.approx(0) and got["country", "b1"].own_gap == pytest.approx(0)
