"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import n_words, unused, with_positions
from faultline.session import cut_lineage


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Share all words among the sources by weight.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn.  No target exceeds ``max_repeats`` times
    the words its source has; what is cut off there goes to the other sources
    by weight, again and again until no target is too high.  Returns source,
    source_size, target and rate (target over size, 0 for an empty source).

    Each sharing round is one sum over the table of sources, so neither their
    number nor their sizes matter to any single task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(totals, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    table = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("cap"))

    total, all_weights = table.agg(F.sum("source_size"), F.sum("weight")).first()
    share, last = (total or 0) / (all_weights or 1), None
    while share != last:
        over = F.col("weight") * share > F.col("cap")
        capped, free = table.agg(
            F.sum(F.when(over, F.col("cap")).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        # The share only grows, so a capped source stays capped.
        share, last = (max(share, (total - capped) / free) if free else share), share
    target = F.least(F.col("weight") * share, F.col("cap"))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return table.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """floor(rate) copies, and one more if the hash of seed and id falls below
    the fraction that is left."""
    draw = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor(rate)
    return (whole + (draw < rate - whole).cast("long")).cast("int")


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0, seeds: int = 32
) -> DataFrame:
    """The targets of :func:`source_targets` with a ``seed`` for each source.

    The draws of a source with few or very uneven documents can miss its
    target by far.  One pass adds up what each of ``seeds`` seeds would take;
    each source gets the seed that comes closest.
    """
    targets = source_targets(sizes, weights, max_repeats)
    rates = targets.select(F.col("source").alias("_source"), "target", "rate")
    taken = [F.sum(F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.lit(s))) for s in range(seeds)]
    tried = (
        sizes.join(rates, sizes["source"].eqNullSafe(rates["_source"]))
        .groupBy("_source")
        .agg(*[t.alias(f"_taken{s}") for s, t in enumerate(taken)])
    )
    misses = tried.join(rates.withColumnRenamed("_source", "_same"), F.col("_source").eqNullSafe(F.col("_same"))).select(
        "_source",
        F.array_min(
            F.array(*[F.struct(F.abs(F.col(f"_taken{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(seeds)])
        )["seed"].alias("seed"),
    )
    return cut_lineage(targets.join(misses, targets["source"].eqNullSafe(misses["_source"])).drop("_source"))


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size")
        )
    )


def count_copies(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    A document of a source with repetition rate r is taken floor(r) times, and
    once more with probability r - floor(r).  The draw is a hash of its id, so
    every run takes the same documents; rows with equal ids are drawn alike.
    Null texts have size 0.  Returns doc_id, source, size, source_size,
    target, copies.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col)
    rates = source_rates(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    return sizes.join(rates, sizes["source"].eqNullSafe(rates["_source"])).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies(F.col("doc_id"), F.col("rate"), F.col("seed")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row repeated, or left out, as :func:`count_copies` says."""
    sizes = document_sizes(docs, id_col, text_col, source_col)
    rates = source_rates(sizes, weights, max_repeats).select(
        F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"), F.col("seed").alias("_mix_seed")
    )
    n, copy = unused(docs, "copies"), unused(docs, "copy")
    times = copies(docs[id_col], rates["_mix_rate"], rates["_mix_seed"])
    taken = docs.join(rates, docs[source_col].eqNullSafe(rates["_mix_source"])).select(
        *[docs[c] for c in docs.columns], times.alias(n)
    )
    return taken.where(F.col(n) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(n)))).drop(n, copy)
