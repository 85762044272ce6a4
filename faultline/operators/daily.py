"""The nightly answer for every day: how far is revenue from normal, and why?

A day is compared with the days of its type (Monday to Friday, or weekend)
among the 14 before it.  The factor with the largest part in the difference is
followed into the segments.  All of it works on daily sums per segment, a few
hundred rows a day whatever the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.metrics import is_weekday, log_mean, metric_terms, ratio
from faultline.operators.rca import compare_rates
from faultline.schemas import ADVERTISER_DIMENSIONS, TOTAL_DIMENSION

#: Factors of revenue, and the metric by which a factor is followed into segments.
FACTOR_METRICS = {"requests": None, "fill_rate": "fill_rate", "render_rate": "render_rate", "price": "ecpm"}
LOOK_BACK = 14


def base_days(days: DataFrame) -> DataFrame:
    """(day, base_day) for all days of the same type among the 14 before."""
    earlier = days.select(F.col("day").alias("base_day"))
    near = F.datediff("day", "base_day").between(1, LOOK_BACK)
    # The week number lets the few days be joined by hash instead of all with all.
    weeks = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(LOOK_BACK // 7))).alias("_back"))
    week = F.floor(F.unix_date("day") / 7)
    return weeks.join(earlier, (week - F.col("_back") == F.floor(F.unix_date("base_day") / 7)) & near).where(
        is_weekday("day") == is_weekday("base_day")
    ).select("day", "base_day")


def blame_factors(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """day, revenue, expected, and the factor with the largest part in the difference."""
    totals = daily.where(F.col("dim_name") == TOTAL_DIMENSION).select(
        "day",
        F.col("requests").cast("double").alias("requests"),
        ratio("fills", "requests").alias("fill_rate"),
        ratio("impressions", "fills").alias("render_rate"),
        ratio("revenue", "impressions").alias("price"),
        "revenue",
    )
    usual = pairs.join(totals.withColumnRenamed("day", "base_day"), "base_day").groupBy("day").agg(
        *[F.median(f).alias(f"usual_{f}") for f in FACTOR_METRICS]
    )
    both = totals.join(usual, "day").withColumn(
        "expected", F.coalesce(F.expr(" * ".join(f"usual_{f}" for f in FACTOR_METRICS)), F.lit(0.0))
    )
    parts = []
    for order, factor in enumerate(FACTOR_METRICS):
        now, before = F.col(factor), F.col(f"usual_{factor}")
        part = F.when((now > 0) & (before > 0), log_mean(F.col("revenue"), F.col("expected")) * F.ln(now / before))
        parts.append(F.struct(F.abs(part).alias("size"), F.lit(-order).alias("order"), F.lit(factor).alias("factor"), part.alias("part")))
    worst = F.array_max(F.array(*parts))
    known = worst["size"].isNotNull()
    return both.select(
        "day", "revenue", "expected", F.when(known, worst["factor"]).alias("factor"), F.when(known, worst["part"]).alias("contribution")
    )


def blame_segments(daily: DataFrame, pairs: DataFrame, blamed: DataFrame) -> DataFrame:
    """For days whose rate or price moved: the dimension in which the move is most
    concentrated, its segment with the largest effect, and that effect's share."""
    followed = {f: metric_terms(m) for f, m in FACTOR_METRICS.items() if m}
    suspects = blamed.where(F.col("factor").isin(list(followed))).select("day", "factor")
    windows = pairs.select("day", F.col("base_day").alias("at")).unionByName(suspects.select("day", F.col("day").alias("at")))
    term = [F.coalesce(*[F.when(F.col("factor") == f, terms[i]) for f, terms in followed.items()]) for i in (0, 1)]
    segments = daily.where(F.col("dim_name") != TOTAL_DIMENSION).withColumnsRenamed(
        {"day": "at", "dim_name": "dimension", "dim_value": "value"}
    )
    rows = windows.join(suspects, "day").join(segments, "at").where(
        ~F.col("dimension").isin(ADVERTISER_DIMENSIONS) | (F.col("factor") == "price")
    )
    test = F.col("at") == F.col("day")
    sums = rows.groupBy("day", "dimension", "value").agg(
        *[
            F.sum(F.when(test == late, term[i]).otherwise(0.0)).alias(f"{name}{int(late)}")
            for i, name in enumerate("nd")
            for late in (False, True)
        ]
    )
    weight = (F.col("w0") + F.col("w1")) / 2
    rated = compare_rates(sums, ["day", "dimension"]).withColumn("effect", weight * F.col("d"))
    found = rated.groupBy("day", "dimension").agg(
        F.try_divide(F.sqrt(F.sum(weight * F.pow(F.col("d") - F.col("tot_d"), 2))), F.abs(F.first("tot_d"))).alias("spread"),
        F.min_by(F.struct("value", F.try_divide("effect", "tot_d").alias("share")), F.struct(-F.abs("effect"), "value")).alias("top"),
    )
    best = found.where("spread is not null").groupBy("day").agg(
        F.min_by(F.struct("dimension", "top"), F.struct(-F.col("spread"), "dimension")).alias("best")
    )
    return best.select(
        "day", "best.dimension", F.col("best.top.value").alias("segment"), F.col("best.top.share").alias("segment_share")
    )


def diagnose_days(daily: DataFrame) -> DataFrame:
    """One row per day that has a base: revenue, what was expected, the factor that
    moved it most and its contribution, and the segment that moved the factor.

    ``daily`` holds the measures per day, dim_name and dim_value with the TOTAL
    row.  The number of requests is not followed into segments.
    """
    pairs = base_days(daily.where(F.col("dim_name") == TOTAL_DIMENSION).select("day"))
    blamed = blame_factors(daily, pairs)
    return blamed.join(blame_segments(daily, pairs, blamed), "day", "left")
