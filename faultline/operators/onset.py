"""When did a segment's rate break and recover, and was it a step or a drift?

For each rate or price episode, the segment's hourly rate is read from the
marginal rollup around the episode.  The normal level is the median hour of
the two days before it, the incident level the median hour inside it, and an
hour is "broken" when it sits on the incident side of their midpoint.  Onset
is the first broken hour, recovery the hour after the last one.  A step makes at
least half of the move within the onset hour; a drift takes longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import ratio

RATE_METRICS = ("fill_rate", "render_rate", "ecpm")


def onset_recovery(rollup_1h: DataFrame, episodes: DataFrame, context_hours: int = 48) -> DataFrame:
    key = ["metric", "dimension", "segment", "start_day"]
    ep = episodes.where(F.col("metric").isin(*RATE_METRICS)).select(
        *key,
        "end_day",
        F.col("start_day").cast("timestamp").alias("_from"),
        F.date_add("end_day", 1).cast("timestamp").alias("_to"),
    )
    pad = F.expr(f"INTERVAL {context_hours} HOURS")
    hours = rollup_1h.join(
        ep,
        (rollup_1h["dimension"] == ep["dimension"])
        & (rollup_1h["value"] == ep["segment"])
        & (rollup_1h["hour"] >= ep["_from"] - pad)
        & (rollup_1h["hour"] < ep["_to"] + pad),
    ).select(
        *[ep[c] for c in key], "end_day", "_from", "_to", "hour",
        F.when(ep["metric"] == "fill_rate", ratio("fills", "requests"))
        .when(ep["metric"] == "render_rate", ratio("impressions", "fills"))
        .otherwise(ratio(F.col("revenue") * 1000.0, "impressions"))
        .alias("rate"),
    ).where(F.col("rate").isNotNull())
    w = Window.partitionBy(*key)
    ordered = w.orderBy("hour")
    pre = F.col("hour") < F.col("_from")
    during = (F.col("hour") >= F.col("_from")) & (F.col("hour") < F.col("_to"))
    lv = hours.select(
        "*",
        F.percentile(F.when(pre, F.col("rate")), 0.5).over(w).alias("base_level"),
        F.percentile(F.when(during, F.col("rate")), 0.5).over(w).alias("incident_level"),
        F.lag("rate").over(ordered).alias("_prev"),
        F.lead("rate").over(ordered).alias("_next"),
        F.lead("hour").over(ordered).alias("_next_hour"),
    )
    mid = (F.col("base_level") + F.col("incident_level")) / 2.0
    broken = F.when(F.col("incident_level") < F.col("base_level"), F.col("rate") < mid).otherwise(F.col("rate") > mid)
    near = F.col("hour") >= F.col("_from") - F.expr("INTERVAL 24 HOURS")
    flagged = lv.withColumn("_broken", broken & near)
    agg = flagged.groupBy(*key).agg(
        F.first("base_level").alias("base_level"),
        F.first("incident_level").alias("incident_level"),
        F.min(F.when(F.col("_broken"), F.struct("hour", "_prev", "rate"))).alias("_on"),
        F.max(F.when(F.col("_broken"), F.struct("hour", "rate", "_next_hour", "_next"))).alias("_off"),
    )
    gap = F.abs(F.col("base_level") - F.col("incident_level"))
    # Half of the move within one hour is a step; a drift crosses the middle in small moves.
    step = F.abs(F.col("_on.rate") - F.col("_on._prev")) >= gap / 2.0
    return agg.select(
        *key,
        "base_level",
        "incident_level",
        F.col("_on.hour").alias("onset_hour"),
        F.col("_on._prev").alias("before_onset"),
        F.col("_on.rate").alias("at_onset"),
        F.col("_off._next_hour").alias("recovery_hour"),
        F.col("_off.rate").alias("before_recovery"),
        F.col("_off._next").alias("at_recovery"),
        F.when(F.col("_on").isNull(), F.lit(None)).when(F.coalesce(step, F.lit(False)), "step").otherwise("drift").alias("shape"),
    )
