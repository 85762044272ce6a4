"""Physical plans: lookups are broadcast, filters reach the scan, no Python on the event path."""

from faultline.operators import rollups
from faultline.operators.books import training_cells
from faultline.plans.inputs import Inputs

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marginal_rollup_plan(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    plan = _plan(rollups.rollup_marginal_1h(inp.labelled()))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "Expand" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_training_window_reaches_the_scan(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    plan = _plan(training_cells(inp.events(), inp.dims(), "2026-06-08", "2026-07-05"))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
