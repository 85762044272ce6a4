"""The evidence table of an investigation: ordered (claim, value, query) rows.

Every number that a written diagnosis may cite is a row here.  Its query names the
check, the metric, the windows and the item, so :func:`replay` can compute the
value again.  Rows are confirmed hypotheses, such as the guilty factor, and cleared
ones: outage, season, sibling metrics, the rest of the traffic.

All checks read the hourly marginal rollup and return one value per item.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import SCAN_METRICS, log_mean, metric_terms, ratio
from faultline.operators import rca
from faultline.operators.forecast import trailing_weekday_median
from faultline.operators.rca import Windows
from faultline.schemas import ADVERTISER_DIMENSIONS, DIMENSIONS, MEASURES

#: Every dimension covers all traffic, so one of them gives the totals.
TOTALS = f"dimension = '{DIMENSIONS[0]}'"


def factor_split(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """Parts of requests, fill rate, render rate and price in the change of revenue a day."""
    tagged = rca.tag_windows(rollup.where(TOTALS), win, "hour")

    def daily(measure: str, test: bool) -> Column:
        days = win.test_days() if test else win.base_days()
        return F.sum(F.when(F.col("_t") == test, F.col(measure)).otherwise(0)) / float(days)

    sums = tagged.agg(*[daily(m, test).alias(f"{m}{int(test)}") for m in MEASURES for test in (False, True)])
    chain = ["requests", "fills", "impressions", "revenue"]
    parts = []
    for name, below, above in zip(rca.FACTORS, [None, *chain], chain):
        old, new = (ratio(f"{above}{i}", f"{below}{i}") if below else F.col(f"{above}{i}") for i in (0, 1))
        part = F.when((old > 0) & (new > 0), log_mean(F.col("revenue1"), F.col("revenue0")) * F.ln(new / old))
        parts.append(F.struct(F.lit(name).alias("item"), part.alias("value")))
    return sums.select(F.inline(F.array(*parts)))


def concentration(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """How concentrated the move is in each dimension."""
    scan = rca.rca_scan(rollup, metric, win).select(F.col("dimension").alias("item"), F.col("concentration").alias("value"))
    return scan if metric in ("ecpm", "rpm") else scan.where(~F.col("item").isin(ADVERTISER_DIMENSIONS))


def retained_traffic(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """Share of daily requests that is left."""
    kept = rca.rca_volume(rollup.where(TOTALS), win)
    return kept.agg(F.lit("requests").alias("item"), F.first("total_retained").alias("value"))


def sibling_metrics(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """Relative change of the other metrics."""
    found = []
    for name in [m for m in SCAN_METRICS if m != metric]:
        sums = rca.rollup_pair_sums(rollup.where(TOTALS), name, win).agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "d0", "d1")])
        found.append(sums.select(F.lit(name).alias("item"), (F.try_divide(ratio("n1", "d1"), ratio("n0", "d0")) - 1).alias("value")))
    return functools.reduce(DataFrame.unionByName, found)


def same_weekdays(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """What is left of the move, as a share, when the test days are compared with the same
    weekdays of three weeks before."""
    num, den = metric_terms(metric)
    daily = rollup.where(TOTALS).groupBy(F.to_date("hour").alias("day")).agg(F.try_divide(F.sum(num), F.sum(den)).alias("y"))
    series = daily.select("day", *[F.lit("all").alias(c) for c in ("dim_name", "dim_value")], F.lit(metric).alias("metric"), "y")
    gaps = trailing_weekday_median(series).where(win.in_test_day("day"))
    sums = rca.rollup_pair_sums(rollup.where(TOTALS), metric, win).agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "d0", "d1")])
    move = sums.select((F.try_divide(ratio("n1", "d1"), ratio("n0", "d0")) - 1).alias("move"))
    gap = gaps.agg((F.avg("gap_pct") / 100).alias("gap"))
    return gap.join(F.broadcast(move)).select(F.lit(metric).alias("item"), F.try_divide("gap", "move").alias("value"))


def rest_of_traffic(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """What is left of the move, as a share, without the segment that has the largest effect
    in each dimension."""
    sums = rca.rollup_pair_sums(rollup, metric, win)
    rated = rca.compare_rates(sums, ["dimension"]).withColumn("effect", F.abs((F.col("w0") + F.col("w1")) * F.col("d")))
    first = F.row_number().over(Window.partitionBy("dimension").orderBy(F.desc("effect"), "value")) == 1
    ranked = rated.withColumn("top", first)
    others = [F.sum(F.when(~F.col("top"), F.col(c))).alias(c) for c in ("n0", "n1", "d0", "d1")]
    left = ranked.groupBy("dimension").agg(
        F.max(F.when(F.col("top"), F.col("value"))).alias("segment"), F.first("tot_d").alias("move"), *others
    )
    if metric not in ("ecpm", "rpm"):
        left = left.where(~F.col("dimension").isin(ADVERTISER_DIMENSIONS))
    return left.select(
        F.concat_ws("=", "dimension", "segment").alias("item"),
        F.try_divide(ratio("n1", "d1") - ratio("n0", "d0"), F.col("move")).alias("value"),
    )


def _factor_status(value: Column) -> Column:
    every = Window.partitionBy("section")
    return F.when(F.abs(value) == F.max(F.abs(value)).over(every), "confirmed").when(
        F.abs(value) < F.abs(F.sum(value).over(every)) / 10, "cleared"
    ).otherwise("measured")


def _beyond(limit: float, beyond: str, within: str, around: float = 0.0) -> Callable[[Column], Column]:
    return lambda value: F.when(F.abs(value - around) > limit, beyond).when(value.isNotNull(), within).otherwise("measured")


#: In order: the check, the claim about an item, and what its value says.
CHECKS: dict[str, tuple[Callable[[DataFrame, str, Windows], DataFrame], str, Callable[[Column], Column]]] = {
    "factor_split": (factor_split, "revenue change from {item}", _factor_status),
    "concentration": (concentration, "{metric} move concentrated in {item}", _beyond(2.0, "confirmed", "cleared")),
    "rest_of_traffic": (rest_of_traffic, "share of the {metric} move left without {item}", _beyond(0.2, "measured", "confirmed")),
    "retained_traffic": (retained_traffic, "share of daily {item} retained", _beyond(0.05, "confirmed", "cleared", 1.0)),
    "sibling_metrics": (sibling_metrics, "{item} moved as well", _beyond(0.05, "confirmed", "cleared")),
    "same_weekdays": (same_weekdays, "{item} follows its weekly season", _beyond(0.5, "cleared", "confirmed")),
}


def evidence_table(rollup: DataFrame, metric: str, win: Windows) -> DataFrame:
    """All checks of a metric's move: step, claim, value, query and status.

    'confirmed' and 'cleared' say whether the claim holds; 'measured' rows settle
    nothing.  Within a check the largest values come first."""
    parts = []
    for section, (name, (check, claim, status)) in enumerate(CHECKS.items()):
        call = {"check": name, "metric": metric, "windows": [win.base_start, win.base_end, win.test_start, win.test_end]}
        before, after = claim.replace("{metric}", metric).split("{item}")
        found = check(rollup, metric, win).withColumn("section", F.lit(section))
        parts.append(
            found.select(
                "section",
                F.concat(F.lit(before), F.col("item"), F.lit(after)).alias("claim"),
                "value",
                F.to_json(F.struct(*[F.lit(v).alias(k) if isinstance(v, str) else F.array(*map(F.lit, v)).alias(k) for k, v in call.items()], "item")).alias("query"),
                status(F.col("value")).alias("status"),
            )
        )
    rows = functools.reduce(DataFrame.unionByName, parts)
    order = Window.orderBy("section", F.abs("value").desc_nulls_last(), "claim")
    return rows.select(F.row_number().over(order).cast("int").alias("step"), "claim", "value", "query", "status")


def replay(rollup: DataFrame, query: str) -> float | None:
    """The value of an evidence row, computed again from its query."""
    call = json.loads(query)
    found = CHECKS[call["check"]][0](rollup, call["metric"], Windows(*call["windows"]))
    row = found.where(F.col("item") == call["item"]).first()
    return row and row["value"]
