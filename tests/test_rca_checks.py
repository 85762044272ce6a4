"""Checks of a suspect segment on made-up traffic, computed by hand.

Ten requests a day in each crossing of two formats and two countries.  Video in DE
fills 8 of them, then 2; everything else fills 5 on both days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.operators import rca
from faultline.schemas import DIMENSIONS

WIN = rca.Windows("2026-06-01", "2026-06-01", "2026-06-02", "2026-06-02")
VIDEO = ("ad_format", "video")


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for day in (1, 2):
        for ad_format in ("video", "banner"):
            for country in ("DE", "FR"):
                fills = {1: 8, 2: 2}[day] if (ad_format, country) == ("video", "DE") else 5
                rows += [(dt.datetime(2026, 6, day, 12), ad_format, country, int(i < fills)) for i in range(10)]
    table = spark.createDataFrame(rows, "event_time timestamp, ad_format string, country string, is_filled int")
    same = {d: F.lit("x") for d in DIMENSIONS if d not in table.columns}
    return table.withColumns(same | {"is_impression": F.lit(0), "revenue": F.lit(0.0)}).cache()


def by_country(df, *columns):
    return {r["value"]: pytest.approx(tuple(r[c] for c in columns)) for r in df.where("dimension = 'country'").collect()}


def test_verdict_counts_concentrated_dimensions(events):
    """Format and country both move by 0.3 in one value: as far from the whole as the whole moved."""
    scan = rca.scan_pairs(rca.event_pair_sums(events, "fill_rate", WIN, DIMENSIONS))
    for cut, above, verdict in ((0.9, 2, "interaction"), (2.0, 0, "global")):
        found = rca.scan_verdict(scan, "fill_rate", cut).first()
        assert (found["dims_above"], found["top_dimension"], found["top_concentration"], found["verdict"]) == (above, "ad_format", 1.0, verdict)
    one = rca.scan_verdict(scan.where("dimension != 'country'"), "fill_rate", 0.9).first()
    assert one["verdict"] == "segment"


def test_uniformity_inside_the_suspect(events):
    found = rca.uniformity_check(events, VIDEO, "fill_rate", WIN)
    assert by_country(found, "r0", "r1", "rel_change", "dim_min", "dim_max") == {"DE": (0.8, 0.2, -0.75, -0.75, 0.0), "FR": (0.5, 0.5, 0.0, -0.75, 0.0)}
    assert found.where("dimension = 'ad_format'").count() == 0


def test_echoes_go_flat_without_the_suspect(events):
    found = rca.holdout_check(events, VIDEO, "fill_rate", WIN)
    assert by_country(found, "change_all", "change_without") == {"DE": (-0.3, 0.0), "FR": (0.0, 0.0)}


def test_bleed_through_is_overlap_times_the_cause(events):
    found = rca.bleed_through_check(events, VIDEO, "fill_rate", WIN)
    assert by_country(found, "change", "overlap", "predicted", "excess") == {"DE": (-0.3, 0.5, -0.15, -0.15), "FR": (0.0, 0.5, -0.15, 0.15)}
