"""Additive rollups: the drill-down layer every analysis reads.

Rollups keep only the five additive measures (requests, fills, impressions,
clicks, revenue); ratios are derived when read.  The marginal rollup holds one
row per (dimension, value, bucket) for each of the nine dimensions separately
-- marginals, not a cube, so its size is the sum of the cardinalities rather
than their product.

Fan-out is planned as one ``Expand`` feeding a partial (map-side) aggregate,
then a single exchange of partial sums: a hot app or segment costs one row per
task, never a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.metrics import day_of, derive_metrics, hour_of, measure_sums, resum
from faultline.schemas import DIMENSIONS, MEASURES, TOTAL_DIMENSION, TOTAL_VALUE

EVENT_MEASURE_INPUTS = ["is_filled", "is_impression", "is_click", "revenue"]


def marginal_sums(
    labelled: DataFrame,
    keys: dict[str, Column],
    dims: list[str] = DIMENSIONS,
    *,
    total: bool = False,
    aggs: dict[str, Column] | None = None,
    inputs: list[str] | None = None,
    dimension_col: str = "dimension",
    value_col: str = "value",
) -> DataFrame:
    """Aggregates per (dimension, value, keys...) for each dimension separately.

    ``keys`` maps output names to bucket expressions (hour, day, window flag);
    ``total=True`` adds the ``('TOTAL', 'all')`` segment.  ``aggs`` maps output
    names to aggregate expressions (default: the five measures) and ``inputs``
    lists the event columns they read.  One pass: an unpivot (planned as one
    ``Expand`` emitting a narrow (dimension, value) pair) feeds a partial
    aggregate, and only partial sums cross the exchange.
    """
    if aggs is None:
        aggs = dict(zip(MEASURES, measure_sums()))
        inputs = EVENT_MEASURE_INPUTS
    key_names = list(keys)
    ids = key_names + list(inputs or [])
    labels = [F.col(d).cast("string").alias(d) for d in dims]
    values = list(dims)
    if total:
        labels.append(F.lit(TOTAL_VALUE).alias(TOTAL_DIMENSION))
        values = [TOTAL_DIMENSION] + values
    base = labelled.select(*[e.alias(k) for k, e in keys.items()], *(inputs or []), *labels)
    long = base.unpivot(ids, values, dimension_col, value_col)
    return long.groupBy(dimension_col, value_col, *key_names).agg(*[a.alias(n) for n, a in aggs.items()]).select(
        dimension_col, value_col, *key_names, *aggs.keys()
    )


def rollup_totals_1m(events: DataFrame) -> DataFrame:
    """Five measures per UTC minute over all traffic; empty minutes have no row."""
    return (
        events.groupBy(F.date_trunc("minute", "event_time").alias("minute"))
        .agg(*measure_sums())
        .select("minute", *MEASURES)
    )


def rollup_marginal_1h(labelled: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Five measures per (dimension, value, UTC hour) for each dimension separately.

    No total row and no crossed cells.  Within a dimension and hour the values
    add up to the hour's totals.
    """
    return marginal_sums(labelled, {"hour": hour_of("event_time")}, dims).select(
        "dimension", "value", "hour", *MEASURES
    )


PAIR_MEASURES = ["requests", "fills", "impressions", "revenue"]


def rollup_pair_1h(labelled: DataFrame, a: str = "os_version", b: str = "country") -> DataFrame:
    """Hourly measures (no clicks) per cell of two crossed dimensions: sizes
    interactions that the marginals dilute."""
    sums = dict(zip(MEASURES, measure_sums()))
    return (
        labelled.groupBy(F.col(a), F.col(b), hour_of("event_time").alias("hour"))
        .agg(*[sums[m].alias(m) for m in PAIR_MEASURES])
        .select(a, b, "hour", *PAIR_MEASURES)
    )


def daily_marginals(labelled: DataFrame, dims: list[str] = DIMENSIONS, total: bool = True) -> DataFrame:
    """Five measures per (day, dim_name, dim_value), with the TOTAL row."""
    return marginal_sums(
        labelled, {"day": day_of("event_time")}, dims, total=total, dimension_col="dim_name", value_col="dim_value"
    ).select("day", "dim_name", "dim_value", *MEASURES)


def metrics_daily(labelled: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Daily measures and derived rates for the TOTAL row and every segment.

    fill_rate, render_rate, ctr, ecpm and rpr are NULL on a zero denominator.
    """
    return with_rates(daily_marginals(labelled, dims))


def with_rates(daily: DataFrame) -> DataFrame:
    return daily.select("day", "dim_name", "dim_value", *MEASURES, *derive_metrics())


def merge_rollups(partials: DataFrame, keys: list[str | Column], measures: list[str] = MEASURES) -> DataFrame:
    """Add up partial rollups sharing a key; a coarser key coarsens the grain.

    Used on read of streamed partial sums and to turn hourly rollups daily.
    """
    return partials.groupBy(*keys).agg(*resum(measures))


def daily_from_hourly(rollup_1h: DataFrame) -> DataFrame:
    """:func:`daily_marginals` summed from the hourly marginal rollup.

    Each dimension covers all traffic, so the TOTAL row adds up one of them."""
    day = day_of("hour").alias("day")
    segments = merge_rollups(rollup_1h, [day, F.col("dimension").alias("dim_name"), F.col("value").alias("dim_value")])
    all_traffic = rollup_1h.where(F.col("dimension") == DIMENSIONS[0])
    total = merge_rollups(
        all_traffic, [day, F.lit(TOTAL_DIMENSION).alias("dim_name"), F.lit(TOTAL_VALUE).alias("dim_value")]
    )
    return total.unionByName(segments)


def hourly_segment_rates(rollup_1h: DataFrame) -> DataFrame:
    """Rates per (dimension, value, hour) of an hourly marginal rollup."""
    return rollup_1h.select("dimension", "value", "hour", "requests", *derive_metrics())
