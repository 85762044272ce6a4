"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from faultline.plans import jobs
from faultline.plans.reference import reference_sql

from .compare import assert_same, duck
from .conftest import data_dir

SQL = reference_sql()

# Alerts need the production volume floors (5000 requests a day), which only
# the larger sample reaches; everything else is checked on the smaller one.
LARGE = {"score_alerts", "collapse_incidents", "incident_timeline", "publish_findings", "score_new_batch",
         "incident_episodes", "rank_by_impact", "top_outperformers", "incident_impact",
         "alert_funnel", "daily_digest"}
ROUNDED = {"score_alerts": 0.01, "collapse_incidents": 0.01, "incident_timeline": 0.01, "publish_findings": 0.01,
           "score_new_batch": 0.01, "volume_alerts": 0.01, "rca_scan": 0.01, "rca_seg": 1e-6, "scan_verdict": 0.01,
           "incident_episodes": 0.01, "rank_by_impact": 0.01, "top_outperformers": 0.01, "ctr_alerts": 0.01,
           "incident_impact": 0.01, "daily_digest": 0.01, "model_gap_check": 0.01}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.1" if name in LARGE else "sf0.01")
    got = getattr(jobs, name)(spark, folder)
    want = duck(SQL[name], folder)
    if name in LARGE:
        assert len(want) > 0, "the reference returns no rows; the comparison would prove nothing"
    assert_same(got, want, rounding_slack=ROUNDED.get(name, 0.0))


def test_model_gap_check_at_scaled_thresholds(spark):
    folder = data_dir("sf0.1")
    sql = (SQL["model_gap_check"].replace("requests >= 5000", "requests >= 500").replace("impressions >= 2000", "impressions >= 300")
           .replace("zu < -3", "zu < -2").replace("zu > 3", "zu > 2"))
    want = duck(sql, folder)
    assert len(want) > 0
    assert_same(jobs.model_gap_check(spark, folder, z_gap=2.0, min_requests=500, min_impressions=300), want)


# The odd copy has NULL ids, repeated rows and keys, and label rows left open
# beside newer ones.
@pytest.mark.parametrize("name", sorted(set(SQL) - LARGE))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    import os

    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    got = getattr(jobs, name)(spark, folder)
    want = duck(SQL[name], folder)
    assert_same(got, want, rounding_slack=ROUNDED.get(name, 0.0))
