"""Search for the label combinations behind a metric's move.

The marginal scans find a single segment.  A fault that sits in a crossing, say
one OS version in one country on one ad format, is diluted there.  Here every
combination of up to three labels is a candidate and is judged by how much of
the move it explains: how far its own change departs from that of all other
traffic, weighted by how evenly it splits the traffic.

Events are summed once per full label combination.  The search then works on
those cells, whose number follows from the labels in use and not from traffic.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.rca import Windows, event_terms, tag_windows
from faultline.schemas import DIMENSIONS, FILL_DIMENSIONS
from faultline.session import cut_lineage

#: Differences below this share of a value are rounding, not a better candidate.
TOLERANCE = 1e-9

SUMS = ["n0", "n1", "d0", "d1"]
CAUSE_SCHEMA = "cause_rank int, labels array<string>, baseline double, observed double, change_out double, score double"


def cause_dimensions(metric: str) -> list[str]:
    """An unfilled request has no advertiser, so only prices can depend on one."""
    return DIMENSIONS if metric in ("ecpm", "rpm") else FILL_DIMENSIONS


def window_cells(labelled: DataFrame, metric: str, win: Windows, dims: list[str]) -> DataFrame:
    """Numerator and denominator of both windows per full label combination."""
    num, den = event_terms(metric)
    test = F.col("_t")

    def total(term: Column, rows: Column) -> Column:
        return F.sum(F.when(rows, term).otherwise(0.0))

    tagged = tag_windows(labelled, win).select("_t", num.alias("_num"), den.alias("_den"), *dims)
    n, d = F.col("_num"), F.col("_den")
    return tagged.groupBy(*dims).agg(
        total(n, ~test).alias("n0"), total(n, test).alias("n1"), total(d, ~test).alias("d0"), total(d, test).alias("d1")
    )


def combination_sums(cells: DataFrame, dims: list[str], depth: int) -> DataFrame:
    """Window sums of all combinations of one to ``depth`` labels.

    ``dims`` holds a combination's labels, NULL for dimensions it leaves open;
    ``level`` has a bit set for each of those."""
    sets = [[F.col(c) for c in chosen] for n in range(1, depth + 1) for chosen in combinations(dims, n)]
    return cells.groupingSets(sets, *dims).agg(F.grouping_id(*dims).alias("level"), *[F.sum(c).alias(c) for c in SUMS])


def rate_candidates(inside: DataFrame, cells: DataFrame, dims: list[str]) -> DataFrame:
    """labels, rates, changes and score of the combinations with traffic in both
    windows, inside and outside."""
    everything = cells.agg(*[F.sum(c).alias(f"all_{c}") for c in SUMS])
    both = inside.where("d0 > 0 and d1 > 0").join(F.broadcast(everything), F.expr("all_d0 > d0 and all_d1 > d1"))
    bits = {dim: 1 << (len(dims) - 1 - i) for i, dim in enumerate(dims)}
    named = [F.when(F.col("level").bitwiseAND(bit) == 0, F.concat(F.lit(f"{dim}="), dim)) for dim, bit in bits.items()]
    rated = both.select(
        F.array_sort(F.array_compact(F.array(*named))).alias("labels"),
        F.expr("n0 / d0").alias("baseline"),
        F.expr("n1 / d1").alias("observed"),
        F.expr("(all_n1 - n1) / (all_d1 - d1) - (all_n0 - n0) / (all_d0 - d0)").alias("change_out"),
        F.expr("(d0 / all_d0 + d1 / all_d1) / 2").alias("share"),
    )
    return rated.withColumn("change_in", F.expr("observed - baseline")).withColumn(
        "score", F.expr("share * (1 - share) * pow(change_in - change_out, 2)")
    )


def best_candidate(found: DataFrame):
    """The highest score; among equals the larger change, fewer labels, text order."""
    for value in (F.col("score"), F.abs("change_in")):
        most = found.agg(F.max(value)).first()[0]
        if most is None:
            return None
        found = found.where(value >= most * (1 - TOLERANCE))
    return found.orderBy(F.size("labels"), "labels").first()


def search_causes(labelled: DataFrame, metric: str, win: Windows, k: int = 5, depth: int = 3) -> DataFrame:
    """The ``k`` label combinations that best explain a metric's move.

    After each find its events are left out and the search starts again, so an
    overlapping echo of the first cause does not come second.  Returns
    cause_rank, labels ('dimension=value', sorted), baseline, observed,
    change_out (the change of all other traffic) and score.  One row per find
    reaches the driver.
    """
    dims = cause_dimensions(metric)
    cells, found = cut_lineage(window_cells(labelled, metric, win, dims)), []
    while len(found) < k:
        best = best_candidate(cut_lineage(rate_candidates(combination_sums(cells, dims, depth), cells, dims)))
        if best is None:
            break
        found.append((len(found) + 1, best.labels, best.baseline, best.observed, best.change_out, best.score))
        carries = F.lit(True)
        for dim, value in (label.split("=", 1) for label in best.labels):
            carries &= F.col(dim) == value
        cells = cells.where(~carries)
    return labelled.sparkSession.createDataFrame(found, CAUSE_SCHEMA)
