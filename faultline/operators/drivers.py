"""Which dimensions should a rate book be keyed on?

A book is good if it predicts weeks that it has not seen.  Starting from one
overall rate, dimensions are added one at a time, each the one that lowers the
error on the left-out weeks most, until none helps.  More dimensions describe
the training weeks ever better, but cells get thin and the error rises again.

Errors follow from counts, sums and squares per label combination and week, so
events are read once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faultline.schemas import FILL_DIMENSIONS
from faultline.session import cut_lineage

#: The error must fall by more than this share of it.
TOLERANCE = 1e-9

#: Outcome of an event, and the events that have one.
OUTCOMES: dict[str, tuple[str, str]] = {
    "fill_rate": ("is_filled", "true"),
    "render_rate": ("is_impression", "is_filled = 1"),
    "ecpm": ("1000 * revenue", "is_impression = 1"),
}

DRIVER_SCHEMA = "metric string, step int, dimension string, error double, gain_pct double"


def outcome_cells(labelled: DataFrame, dims: list[str]) -> DataFrame:
    """Per week, metric and label combination: count, sum and sum of squares of the outcomes."""
    outcomes = F.inline(
        F.array(
            *[
                F.struct(F.lit(metric).alias("metric"), F.when(F.expr(rows), F.expr(f"double({outcome})")).alias("y"))
                for metric, (outcome, rows) in OUTCOMES.items()
            ]
        )
    )
    rows = labelled.select(F.date_trunc("week", "event_time").alias("week"), *dims, outcomes).where("y is not null")
    return rows.groupBy("metric", "week", *dims).agg(
        F.count("y").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")
    )


def left_out_errors(cells: DataFrame, metric: str, chosen: list[str], options: list[str]) -> DataFrame:
    """Mean squared error of the chosen dimensions with each option added.

    Each week is predicted from the same labels in the other weeks, or from all
    their traffic if they lack those labels."""
    added = F.inline(F.array(*[F.struct(F.lit(o).alias("option"), (F.col(o) if o else F.lit("")).alias("value")) for o in options]))
    cell = ["option", "value", *chosen]
    sums = [F.sum(c).alias(c) for c in ("n", "s", "q")]
    weekly = cells.where(F.col("metric") == metric).select("week", *chosen, "n", "s", "q", added).groupBy("week", *cell).agg(*sums)

    def elsewhere(total: str, keys: list[str]) -> Column:
        return F.sum(total).over(Window.partitionBy(*keys)) - F.sum(total).over(Window.partitionBy("week", *keys))

    # All weeks' totals per option, from one small row per week.
    by_week = weekly.groupBy("option", "week").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    usual = by_week.select("option", "week", F.try_divide(elsewhere("s", ["option"]), elsewhere("n", ["option"])).alias("usual"))
    guessed = weekly.withColumn("known", F.try_divide(elsewhere("s", cell), elsewhere("n", cell))).join(usual, ["option", "week"])
    guess = F.coalesce("known", "usual", F.lit(0.0))
    missed = F.col("q") - 2 * guess * F.col("s") + F.col("n") * guess * guess
    return guessed.groupBy("option").agg((F.sum(missed) / F.sum("n")).alias("error")).select(F.lit(metric).alias("metric"), "*")


def select_book_drivers(labelled: DataFrame, dims: list[str] = FILL_DIMENSIONS) -> DataFrame:
    """Forward selection of book dimensions for fill rate, render rate and eCPM.

    ``labelled`` holds the training events of several weeks.  Returns metric,
    step, the dimension added, the error after it and gain_pct, how much that
    is below the error before.  Per step, one error per metric and dimension
    reaches the driver.
    """
    cells = cut_lineage(outcome_cells(labelled, dims))
    chosen: dict[str, list[str]] = {metric: [] for metric in OUTCOMES}
    before: dict[str, float] = {}
    found, running = [], list(OUTCOMES)
    while running:
        tried = [
            left_out_errors(cells, m, chosen[m], ([] if m in before else [""]) + [d for d in dims if d not in chosen[m]])
            for m in running
        ]
        errors: dict[str, dict[str, float]] = {m: {} for m in running}
        for metric, option, error in functools.reduce(DataFrame.unionByName, tried).collect():
            errors[metric][option] = error
        for metric in list(running):
            options = errors[metric]
            last = before.setdefault(metric, options.pop("", 0.0))
            least = min(options.values(), default=last)
            if not least < last * (1 - TOLERANCE):
                running.remove(metric)
                continue
            dim = min(d for d, error in options.items() if error <= least * (1 + TOLERANCE))
            chosen[metric].append(dim)
            found.append((metric, len(chosen[metric]), dim, options[dim], 100 * (1 - options[dim] / last)))
            before[metric] = options[dim]
            if len(chosen[metric]) == len(dims):
                running.remove(metric)
    return labelled.sparkSession.createDataFrame(found, DRIVER_SCHEMA)
