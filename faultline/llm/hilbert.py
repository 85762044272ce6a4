"""Sharding along a Hilbert curve through several metadata columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import with_positions


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points with ``bits``-bit coordinates.

    Neighbours on the curve differ by one step in one coordinate, so a run of
    the curve covers a compact box of all columns at once.
    """
    x = [np.asarray(a, dtype=np.int64).copy() for a in axes]
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level
        low = q - 1
        for a in x:
            high = (a & q) != 0
            swap = np.where(high, 0, (x[0] ^ a) & low)
            x[0] ^= np.where(high, low, swap)
            if a is not x[0]:
                a ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for a in x:
            index = (index << 1) | (((a ^ flip) >> b) & 1)
    return index


def value_levels(df: DataFrame, column: str, bits: int) -> DataFrame:
    """Map each value of a text column to a level in [0, 2^bits), keeping the
    order of values (null last)."""
    ranked = with_positions(df.select(F.col(column).alias("_value")).distinct(), F.col("_value").asc_nulls_last())
    n = max(1, ranked.count())
    return ranked.select("_value", F.floor(F.col("position") * (1 << bits) / n).cast("long").alias("_level"))


def size_level(size: Column, bits: int) -> Column:
    """Level of a size on a logarithmic scale: 2^bits levels from 0 to 2^40."""
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(0)) + 1.0) * ((1 << bits) / 40)), F.lit((1 << bits) - 1)).cast("long")


def shard_by_curve(
    rows: DataFrame,
    shards: int,
    text_dims: Sequence[str],
    size_dims: Sequence[str],
    tie_break: Sequence[str],
    bits: int = 8,
) -> DataFrame:
    """Sort rows along the curve through the given columns and cut the line
    into ``shards`` runs whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).
    Each shard then spans few values of every column, so the minimum and
    maximum that Parquet keeps per file let a filter on any of them skip most
    files.  ``tie_break`` orders rows at one point of the curve; rows equal
    there too may swap places.
    """
    levels = []
    for i, column in enumerate(text_dims):
        table = value_levels(rows, column, bits).withColumnsRenamed({"_value": f"_value{i}", "_level": f"_level{i}"})
        rows = rows.join(table, rows[column].eqNullSafe(table[f"_value{i}"])).drop(f"_value{i}")
        levels.append(f"_level{i}")
    for column in size_dims:
        levels.append(f"_level{len(levels)}")
        rows = rows.withColumn(levels[-1], size_level(F.coalesce(F.col(column), F.lit(0)), bits))

    @F.pandas_udf("long")
    def curve(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([a.to_numpy() for a in axes], bits))

    curved = rows.withColumn("_curve", curve(*levels)).drop(*levels)
    placed = with_positions(curved, F.col("_curve"), *[F.col(c) for c in tie_break], name="_position")
    n = max(1, placed.count())
    return cut_runs(placed, n, shards).drop("_curve", "_position")


def cut_runs(placed: DataFrame, n: int, shards: int) -> DataFrame:
    """Shard s takes the positions from ceil(s * n / shards) on."""
    shard = F.expr(f"(_position * {shards}) div {n}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_position") - first)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one sub-folder per shard, rows in curve order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
