"""The minutes in which a segment's rate broke and recovered, with their uncertainty.

An episode says on which days a rate was off; repairs and releases are logged
to the minute.  Per episode, the segment's requests are added up by minute from
the day before it to the day after it.  Each minute then has a score: how much
better the episode's level explains it than the normal level.  The fault is the
stretch of minutes with the largest sum of scores, found from running sums in
one pass, however long the episode is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import day_of, ratio
from faultline.operators.onset import RATE_METRICS
from faultline.operators.rca import event_terms
from faultline.schemas import DIMENSIONS, TOTAL_DIMENSION, TOTAL_VALUE
from faultline.session import cut_lineage

KEY = ["metric", "dimension", "segment", "start_day"]


def episode_minutes(labelled: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per episode and minute: weight ``d``, sum ``s`` and sum of squares ``q`` of
    its metric, and whether the minute lies in the episode's days.

    There are at most as many episode days as segments times days, whatever the
    traffic, so they are sent to all tasks; only sums by minute are shuffled."""
    spans = episodes.where(F.col("metric").isin(*RATE_METRICS)).select(
        *KEY, "end_day", F.explode(F.sequence(F.date_sub("start_day", 1), F.date_add("end_day", 1))).alias("day")
    )
    first, last = spans.agg(F.min("day"), F.max("day")).first()
    inside = day_of("event_time").between(F.lit(first), F.lit(last)) if first else F.lit(False)
    segments = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in DIMENSIONS]
    segments.append(F.struct(F.lit(TOTAL_DIMENSION).alias("dimension"), F.lit(TOTAL_VALUE).alias("segment")))
    terms = {m: event_terms(m) for m in RATE_METRICS}
    events = labelled.where(inside).select(
        day_of("event_time").alias("day"),
        F.date_trunc("minute", "event_time").alias("minute"),
        *[c.alias(f"{m}_{part}") for m, pair in terms.items() for part, c in zip("sd", pair)],
        F.inline(F.array(*segments)),
    )

    def of_metric(part: str) -> Column:
        return F.coalesce(*[F.when(F.col("metric") == m, F.col(f"{m}_{part}")) for m in RATE_METRICS])

    hit = events.join(F.broadcast(spans), ["day", "dimension", "segment"])
    sums = hit.groupBy(*KEY, "end_day", "minute").agg(
        F.sum(of_metric("d")).alias("d"), F.sum(of_metric("s")).alias("s"), F.sum(of_metric("s") * of_metric("s")).alias("q")
    )
    return sums.where("d > 0").withColumn("inside", day_of("minute").between(F.col("start_day"), F.col("end_day"))).drop("end_day")


def find_stretch(minutes: DataFrame) -> DataFrame:
    """Add both levels and the best stretch, ``onset`` to ``last``, given a first guess ``inside``."""
    whole = Window.partitionBy(*KEY)
    running = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)

    def level(rows: Column) -> Column:
        return ratio(F.sum(F.when(rows, F.col("s"))).over(whole), F.sum(F.when(rows, F.col("d"))).over(whole))

    levels = minutes.withColumns({"base_level": level(~F.col("inside")), "incident_level": level(F.col("inside"))})
    mean = F.when(F.col("inside"), F.col("incident_level")).otherwise(F.col("base_level"))
    squares = F.col("q") - 2 * mean * F.col("s") + mean * mean * F.col("d")
    spread = levels.withColumn("variance", ratio(F.sum(squares).over(whole), F.sum("d").over(whole)))
    middle = (F.col("base_level") + F.col("incident_level")) / 2
    # Equal levels give no evidence; a rate that never varies gives all of it.
    score = (F.col("incident_level") - F.col("base_level")) * (F.col("s") - F.col("d") * middle) / F.greatest("variance", F.lit(1e-9))
    scored = spread.withColumn("score", F.coalesce(score, F.lit(0.0))).withColumn("after", F.sum("score").over(running))
    scored = scored.withColumn("before", F.col("after") - F.col("score"))
    scored = scored.withColumn("low", F.min(F.struct("before", "minute")).over(running))
    best = F.max(F.struct((F.col("after") - F.col("low.before")).alias("gain"), "minute", F.col("low.minute").alias("onset"))).over(whole)
    return scored.withColumn("best", best).withColumns({"onset": F.col("best.onset"), "last": F.col("best.minute"), "gain": F.col("best.gain")})


def minute_breaks(labelled: DataFrame, episodes: DataFrame, refits: int = 2, certainty: float = 0.95) -> DataFrame:
    """Onset and recovery minute of every fill, render and price episode.

    The levels are first those of the episode's days and of the days around
    them, then ``refits`` times those inside and outside of the stretch found.
    ``onset_from`` to ``onset_to`` holds the onset with the given certainty, if the rate
    has two levels; the same for the recovery, which is the first minute with
    traffic after the fault and NULL while there is none.  Episodes without a
    normal minute around them, or whose levels are equal, are left out.
    """
    found = find_stretch(cut_lineage(episode_minutes(labelled, episodes)))
    for _ in range(refits):
        # A plan of its own per fit keeps the next one small.
        again = cut_lineage(found.select(*KEY, "minute", "d", "s", "q", F.col("minute").between(F.col("onset"), F.col("last")).alias("inside")))
        found = find_stretch(again)
    whole = Window.partitionBy(*KEY)
    running = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    at_onset = F.min(F.when(F.col("minute") == F.col("onset"), F.col("before"))).over(whole)
    at_last = F.min(F.when(F.col("minute") == F.col("last"), F.col("after"))).over(whole)
    weighed = found.withColumns(
        {
            "next": F.lead("minute").over(whole.orderBy("minute")),
            "as_onset": F.when(F.col("minute") <= F.col("last"), F.exp(at_onset - F.col("before"))).otherwise(0.0),
            "as_last": F.when(F.col("minute") >= F.col("onset"), F.exp(F.col("after") - at_last)).otherwise(0.0),
        }
    )
    shares = {f"{c}_share": F.sum(c).over(running) / F.sum(c).over(whole) for c in ("as_onset", "as_last")}
    tail = (1 - certainty) / 2

    def bound(share: str, minute: str, at: float) -> Column:
        return F.min(F.when(F.col(share) >= at, F.struct("minute", F.col(minute).alias("value"))))["value"]

    return (
        weighed.withColumns(shares)
        .where("gain > 0")
        .groupBy(*KEY)
        .agg(
            F.first("base_level").alias("base_level"),
            F.first("incident_level").alias("incident_level"),
            F.first("onset").alias("onset"),
            bound("as_onset_share", "minute", tail).alias("onset_from"),
            bound("as_onset_share", "minute", 1 - tail - 1e-9).alias("onset_to"),
            F.min(F.when(F.col("minute") == F.col("last"), F.col("next"))).alias("recovery"),
            bound("as_last_share", "next", tail).alias("recovery_from"),
            bound("as_last_share", "next", 1 - tail - 1e-9).alias("recovery_to"),
        )
    )
