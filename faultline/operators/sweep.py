"""Which apps or advertisers really changed, with a limit on false findings.

Among thousands of ids, some always look bad by chance.  Each id is therefore
tested against the move that all ids share, and the list is cut where the
expected share of chance findings would pass a limit (Benjamini and Hochberg).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.functions.metrics import ratio
from faultline.operators.rca import Windows, event_terms, tag_windows
from faultline.session import cut_lineage

#: Chebyshev coefficients of the complementary error function, by rising power.
ERFC = [
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
]
#: Squared z-score that half of all chance values stay under.
CHANCE_MEDIAN = 0.4549364
#: Finest steps in which p-values are counted across tasks.
STEPS_PER_DECADE = 100


def two_sided_p(z: Column) -> Column:
    """Probability of a normal value at least as far from 0 as ``z``, to seven digits at any distance."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + x / 2)
    power = F.lit(0.0)
    for c in reversed(ERFC):
        power = power * t + c
    return F.greatest(t * F.exp(power - x * x), F.lit(1e-300))


def within_false_share(tests: DataFrame, limit: float) -> DataFrame:
    """Add ``is_finding``: p-values at or below the largest p with p x tests <= limit x rank.

    Ranks come from a count per step of log p and an order within each step, so
    no task sorts all ids.  The table of steps has at most 30,001 rows."""
    step = F.floor(-F.log10("p") * STEPS_PER_DECADE)
    stepped = tests.withColumn("_step", step)
    steps = stepped.where("p IS NOT NULL").groupBy("_step").agg(F.count("*").alias("_n"))
    steps = steps.select(
        "_step",
        (F.sum("_n").over(Window.orderBy(F.desc("_step"))) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_tests"),
    )
    possible = stepped.where(F.col("p") <= limit).join(F.broadcast(steps), "_step")
    rank = F.col("_before") + F.count("*").over(Window.partitionBy("_step").orderBy("p"))
    cut = possible.withColumn("_rank", rank).where(F.col("p") * F.col("_tests") <= limit * F.col("_rank")).agg(F.max("p").alias("_cut"))
    marked = tests.crossJoin(F.broadcast(cut))
    return marked.withColumn("is_finding", F.coalesce(F.col("p") <= F.col("_cut"), F.lit(False))).drop("_cut")


def entity_findings(events: DataFrame, id_col: str, metric: str, win: Windows, limit: float = 0.05, least: int = 30) -> DataFrame:
    """Every id with its rates in both windows, its own change, and whether that is a finding.

    ``expected`` is the id's base rate times the move that the median unit of traffic
    shows.  ``z`` compares the test rate with it; if ids vary more from week to
    week than chance allows, all z-scores shrink by the same factor.
    ``own_change`` is the gap to ``expected``, drawn towards 0 as far as the
    id's own noise explains it.  Ids with fewer than ``least`` units in a window
    cannot be judged: their z and p are NULL and they are no finding.
    """
    num, den = event_terms(metric)
    known = tag_windows(events.where(F.col(id_col).isNotNull() & (F.col(id_col) != "")), win)
    test = F.col("_t")
    sums = known.select(F.col(id_col).alias("id"), "_t", num.alias("s"), den.alias("d")).groupBy("id").agg(
        *[F.sum(F.when(when, F.col(c)).otherwise(0.0)).alias(f"{c}{i}") for c in "sd" for i, when in enumerate((~test, test))],
        F.sum(F.col("s") * F.col("s")).alias("q"),
    )
    # All further steps read the sums per id, never the events again.
    rates = cut_lineage(sums).where("d0 > 0 AND d1 > 0").withColumns({"r0": ratio("s0", "d0"), "r1": ratio("s1", "d1")})
    judged = (F.col("d0") >= least) & (F.col("d1") >= least)
    inner = F.col("q") - F.col("d0") * F.col("r0") ** 2 - F.col("d1") * F.col("r1") ** 2
    common = rates.withColumn("inner", F.greatest(inner, F.lit(0.0))).where(judged).agg(
        F.expr("percentile(r1 / r0, 0.5D, CAST(d1 AS BIGINT)) FILTER (WHERE r0 > 0)").alias("move"),
        ratio(F.sum("inner"), F.sum(F.col("d0") + F.col("d1"))).alias("spread"),
    )
    # Ids that never varied still get some of the variance of all ids.
    variance = (F.greatest(inner, F.lit(0.0)) + 10 * F.col("spread")) / (F.col("d0") + F.col("d1") + 10)
    tested = rates.crossJoin(F.broadcast(common)).withColumns(
        {
            "expected": F.col("r0") * F.col("move"),
            "noise": F.sqrt(variance * (F.col("move") ** 2 / F.col("d0") + 1 / F.col("d1"))),
        }
    )
    tested = tested.withColumn("raw", F.when(judged, F.try_divide(F.col("r1") - F.col("expected"), F.col("noise"))))
    gap = F.col("r1") - F.col("expected")
    over = tested.agg(
        F.greatest(F.lit(1.0), F.sqrt(F.percentile(F.col("raw") ** 2, 0.5) / CHANCE_MEDIAN)).alias("over"),
        F.greatest(F.lit(0.0), F.avg(F.when(judged, gap**2 - F.col("noise") ** 2))).alias("real"),
    )
    scaled = tested.crossJoin(F.broadcast(over)).withColumn("z", F.col("raw") / F.col("over"))
    trusted = F.coalesce(F.try_divide(F.col("real"), F.col("real") + (F.col("noise") * F.col("over")) ** 2), F.lit(0.0))
    tests = scaled.select(
        "id", "r0", "r1", "expected", F.col("d1").alias("test_den"), (gap * trusted).alias("own_change"), "z", two_sided_p(F.col("z")).alias("p")
    )
    tests = tests.withColumn("p", F.when(F.col("z").isNotNull(), F.col("p")))
    return within_false_share(cut_lineage(tests), limit)
