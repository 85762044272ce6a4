"""Traffic forecasts that add up over parent and child segments.

Each series has a forecast of its own, so countries need not add up to their
region, nor regions to all traffic.  The forecasts are moved as little as their
bands allow (weighted least squares) until they do.  A segment is then judged
by what its parent's deviation does not explain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.schemas import TOTAL_DIMENSION
from faultline.session import cut_lineage

PARENT = ["parent_name", "parent_value"]
SEGMENT = ["dim_name", "dim_value"]


def _lift(nodes: DataFrame, children: Column) -> DataFrame:
    """Merge into each parent's estimate ``x`` (variance ``v``) the sums of its
    ``children``, one sum per dimension, each weighed by its certainty."""
    sums = nodes.where(children).groupBy("day", *PARENT, F.col("dim_name").alias("_of")).agg(F.sum("x").alias("_s"), F.sum("v").alias("_v"))
    merged = sums.groupBy("day", *PARENT).agg(F.sum(F.col("_s") / F.col("_v")).alias("_sw"), F.sum(1 / F.col("_v")).alias("_w"))
    merged = merged.withColumnsRenamed(dict(zip(PARENT, SEGMENT)))
    weight = 1 / F.col("v") + F.coalesce("_w", F.lit(0.0))
    x = F.when(F.col("_w").isNull(), F.col("x")).otherwise((F.col("x") / F.col("v") + F.col("_sw")) / weight)
    return nodes.join(merged, ["day", *SEGMENT], "left").withColumns({"x": x, "v": 1 / weight}).drop("_sw", "_w")


def _lower(nodes: DataFrame, children: Column) -> DataFrame:
    """Share each parent's gap to the sum of its ``children`` among them, by variance."""
    sums = nodes.where(children).groupBy("day", "dim_name", *PARENT).agg(F.sum("x").alias("_s"), F.sum("v").alias("_v"))
    parents = nodes.select("day", *[F.col(a).alias(b) for a, b in zip(SEGMENT, PARENT)], F.col("x").alias("_p"))
    gaps = sums.join(parents, ["day", *PARENT]).select("day", "dim_name", *PARENT, ((F.col("_p") - F.col("_s")) / F.col("_v")).alias("_gap"))
    moved = F.when(children, F.col("x") + F.col("v") * F.coalesce("_gap", F.lit(0.0))).otherwise(F.col("x"))
    return nodes.join(gaps, ["day", "dim_name", *PARENT], "left").withColumn("x", moved).drop("_gap")


def reconcile_forecast(band: DataFrame, hierarchy: DataFrame, metric: str = "requests") -> DataFrame:
    """Forecasts of an additive metric that add up, and each segment's own deviation.

    ``hierarchy`` names each segment's parent: countries belong to regions, all
    others to the total.  ``reconciled`` is the forecast moved by least squares with
    the squared band widths as variances; a series without a band counts as
    uncertain by its whole size.  ``given_parent`` scales it by the parent's
    observed value over its forecast; ``own_gap`` is what remains, and ``is_own``
    says that it exceeds half the band.  Segments without a known parent keep
    their forecast and are judged by it.
    """
    half = F.coalesce(F.col("yhat_upper") - F.col("yhat"), F.abs("yhat"))
    series = band.where((F.col("metric") == metric) & F.col("yhat").isNotNull())
    nodes = series.join(hierarchy, SEGMENT, "left").select(
        "day", *SEGMENT, *PARENT, "y", "yhat", half.alias("half"), F.col("yhat").alias("x"), F.greatest(half * half, F.lit(1e-9)).alias("v")
    )
    low, high = (F.coalesce(c, F.lit(False)) for c in (F.col("parent_name") != TOTAL_DIMENSION, F.col("parent_name") == TOTAL_DIMENSION))
    lifted = cut_lineage(_lift(cut_lineage(_lift(nodes, low)), high))
    done = cut_lineage(_lower(cut_lineage(_lower(lifted, high)), low))
    parents = done.select("day", *[F.col(a).alias(b) for a, b in zip(SEGMENT, PARENT)], F.try_divide("y", "x").alias("_moved"))
    given = F.col("x") * F.coalesce("_moved", F.lit(1.0))
    own = F.col("y") - given
    return done.join(parents, ["day", *PARENT], "left").select(
        "day", *SEGMENT, F.lit(metric).alias("metric"), *PARENT, "y", "yhat", F.col("x").alias("reconciled"),
        given.alias("given_parent"), own.alias("own_gap"), (F.abs(own) > F.col("half")).alias("is_own"),
    )
