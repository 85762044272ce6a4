"""Is a whole segment at fault, or only its crossing with a second dimension?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import day_of, ratio
from faultline.operators.rollups import EVENT_MEASURE_INPUTS, marginal_sums
from faultline.schemas import ADVERTISER_DIMENSIONS, DIMENSIONS, TOTAL_DIMENSION, TOTAL_VALUE

EPISODE_KEY = ["metric", "dimension", "segment", "start_day", "end_day"]

#: Metric -> (numerator, denominator) over the additive measures; a request
#: count is its own numerator and denominator.
TERMS = {
    "fill_rate": ("fills", "requests"),
    "render_rate": ("impressions", "fills"),
    "ecpm": ("revenue * 1000", "impressions"),
    "requests": ("requests", "requests"),
}


def segment_cells(labelled: DataFrame, segments: DataFrame) -> DataFrame:
    """Daily measures of the given segments, split by every dimension in turn.

    ``segments`` has ``dimension`` and ``segment`` (``TOTAL``, ``all`` for all
    traffic).  An event goes only to the segments that it belongs to, and is
    summed there before anything is exchanged.
    """
    own = [F.struct(F.lit(TOTAL_DIMENSION).alias("dimension"), F.lit(TOTAL_VALUE).alias("segment"))]
    own += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS]
    placed = labelled.select("event_time", *EVENT_MEASURE_INPUTS, *DIMENSIONS, F.inline(F.array(*own))).join(
        segments.distinct(), ["dimension", "segment"]
    )
    keys = {"of_dimension": F.col("dimension"), "of_segment": F.col("segment"), "day": day_of("event_time")}
    return marginal_sums(placed, keys, total=True)


def _by_metric(part: int) -> Column:
    out = F.lit(None).cast("double")
    for metric, terms in TERMS.items():
        out = F.when(F.col("metric") == metric, F.expr(terms[part]).cast("double")).otherwise(out)
    return out


def diagnose(episodes: DataFrame, cells: DataFrame, base_days: int = 7, carried: float = 0.9, confined: float = 0.5) -> DataFrame:
    """One finding per episode from the :func:`segment_cells` of its segment.

    The episode's days are compared with the ``base_days`` dates before it.
    In each other dimension every value has an effect: its change in requests
    per date, or its rate change times its mean share of the denominator.  The
    dimension's core is the fewest values that carry ``carried`` of the summed
    effect.  The dimension whose core has the smallest share of the traffic is
    the crossing; below ``confined`` the fault is confined to it, else the
    whole segment is at fault.
    """
    e, c = episodes.select(*EPISODE_KEY).alias("e"), cells.alias("c")
    joined = e.join(
        c,
        (F.col("e.dimension") == F.col("c.of_dimension"))
        & (F.col("e.segment") == F.col("c.of_segment"))
        & F.col("c.day").between(F.date_sub("e.start_day", base_days), F.col("e.end_day")),
    )
    test, num, den = F.col("day") >= F.col("start_day"), F.col("num"), F.col("den")
    sums = (
        joined.select(
            *[F.col(f"e.{k}").alias(k) for k in EPISODE_KEY],
            F.col("c.dimension").alias("cross"),
            F.col("c.value").alias("value"),
            "day",
            _by_metric(0).alias("num"),
            _by_metric(1).alias("den"),
        )
        .groupBy(*EPISODE_KEY, "cross", "value")
        .agg(
            F.sum(F.when(test, 0.0).otherwise(num)).alias("n0"),
            F.sum(F.when(test, num).otherwise(0.0)).alias("n1"),
            F.sum(F.when(test, 0.0).otherwise(den)).alias("d0"),
            F.sum(F.when(test, den).otherwise(0.0)).alias("d1"),
        )
    )
    counted = F.col("metric") == "requests"
    test_days = F.datediff("end_day", "start_day") + 1
    r0 = F.when(counted, F.col("n0") / base_days).otherwise(ratio("n0", "d0"))
    r1 = F.when(counted, F.col("n1") / test_days).otherwise(ratio("n1", "d1"))
    rated = sums.withColumns({"r0": r0, "r1": r1})
    whole = rated.where(F.col("cross") == TOTAL_DIMENSION).select(
        *EPISODE_KEY, F.col("r0").alias("baseline"), F.col("r1").alias("observed")
    )

    per_cross = Window.partitionBy(*EPISODE_KEY, "cross")
    share0, share1 = (F.col(d) / F.sum(d).over(per_cross) for d in ("d0", "d1"))
    effects = (
        rated.where(~F.col("cross").isin(TOTAL_DIMENSION) & (F.col("cross") != F.col("dimension")))
        .where(~F.col("cross").isin(ADVERTISER_DIMENSIONS) | (F.col("metric") == "ecpm"))
        .where((F.col("d0") > 0) & (F.col("d1") > 0))
        .withColumn("share", share1)
        .withColumn("effect", (F.col("r1") - F.col("r0")) * F.when(counted, 1.0).otherwise((share0 + share1) / 2))
        .withColumn("total", F.sum("effect").over(per_cross))
        .where("total != 0")
        .withColumn("effect", F.col("effect") * F.signum("total"))
    )
    before = per_cross.orderBy(F.col("effect").desc(), "value").rowsBetween(Window.unboundedPreceding, -1)
    core = (
        effects.withColumn("before", F.coalesce(F.sum("effect").over(before), F.lit(0.0)))
        .where(F.col("before") < carried * F.abs("total"))
        .groupBy(*EPISODE_KEY, "cross")
        .agg(F.sort_array(F.collect_list("value")).alias("core_values"), F.sum("share").alias("core_share"))
    )
    best = core.groupBy(*EPISODE_KEY).agg(
        F.min(F.struct("core_share", F.size("core_values").alias("n"), "cross", "core_values")).alias("best")
    )
    return episodes.select(*EPISODE_KEY).join(whole, EPISODE_KEY, "left").join(best, EPISODE_KEY, "left").select(
        *EPISODE_KEY,
        "baseline",
        "observed",
        F.col("best.cross").alias("cross_dimension"),
        F.col("best.core_values").alias("core_values"),
        F.col("best.core_share").alias("core_share"),
        F.when(F.col("best.core_share") < confined, "confined").when(F.col("best").isNotNull(), "uniform").alias("verdict"),
    )
