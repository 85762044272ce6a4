"""Labels that arrive after their events: correct the stored rollup, report what moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.enrich import Dimensions, label_events
from faultline.operators.rollups import rollup_marginal_1h
from faultline.schemas import DIMENSIONS
from faultline.sources.ranges import replace_range, stored_loads


def relabelled_traffic(events: DataFrame, known: Dimensions, full: Dimensions) -> DataFrame:
    """Requests and revenue per day, dimension, old_value and new_value of the
    events whose label changes when all label rows are known."""
    old = [d for d in DIMENSIONS if d != "ad_format"]
    before = label_events(events, known).withColumnsRenamed({d: f"old_{d}" for d in old})
    both = label_events(before, full).select(
        F.to_date("event_time").alias("day"),
        "revenue",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"old_{d}").alias("old_value"), F.col(d).alias("new_value")) for d in old])),
    )
    moved = both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return moved.groupBy("day", "dimension", "old_value", "new_value").agg(
        F.count("*").alias("requests"), F.sum("revenue").alias("revenue")
    )


def apply_labels(events: DataFrame, known: Dimensions, full: Dimensions, since: dt.datetime | None, path: str) -> DataFrame:
    """Bring the hourly rollup at ``path`` up to date with labels valid from ``since`` on.

    Only hours from there on are summed again; earlier ones keep their files.  A
    rollup that does not exist yet is first built with the labels known before.
    Returns what moved (see :func:`relabelled_traffic`).
    """
    spark = events.sparkSession
    if 0 not in stored_loads(spark, path):
        replace_range(rollup_marginal_1h(label_events(events, known)), path, 0, "hour")
    if since is None:
        return relabelled_traffic(events.limit(0), known, full)
    hour = since.replace(minute=0, second=0, microsecond=0)
    touched = events.where(F.col("event_time") >= F.lit(hour))
    replace_range(rollup_marginal_1h(label_events(touched, full)), path, 1, "hour", hour)
    return relabelled_traffic(touched, known, full)
