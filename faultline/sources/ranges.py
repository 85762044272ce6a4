"""Tables kept as numbered loads, each of which replaces a time range.

Layout: ``<path>/rows/load=<n>/month=yyyyMM/`` and ``<path>/loads/load=<n>/``,
one row with the range.  A load never rewrites earlier files.  On read, a row
counts only if no later load replaced its time, so a redelivered or corrected
range never doubles rows, and rows that it no longer has are gone.  A load
becomes visible when its range is written, after its rows.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.metrics import month_of

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
#: Limits of a range that is open at one end, in microseconds.
FIRST, LAST = -(1 << 62), 1 << 62

Range = tuple[int, int]


def micros(time: dt.datetime | None, default: int) -> int:
    return default if time is None else (time - EPOCH) // dt.timedelta(microseconds=1)


def replace_range(
    df: DataFrame, path: str, load: int, time_col: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> None:
    """Store ``df`` as load ``load``: all there is from ``since`` to before ``until``.

    Storing the same load again replaces it."""
    rows = df.withColumn("month", month_of(time_col)).sortWithinPartitions("month", *df.columns[:3])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(
        posixpath.join(path, "rows", f"load={load}")
    )
    limits = df.sparkSession.range(1).select(
        F.lit(micros(since, FIRST)).cast("long").alias("since"), F.lit(micros(until, LAST)).cast("long").alias("until")
    )
    limits.coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "loads", f"load={load}"))


def stored_loads(spark: SparkSession, path: str) -> dict[int, Range]:
    """The range of every load (one small row each)."""
    try:
        rows = spark.read.schema("since long, until long, load int").parquet(posixpath.join(path, "loads")).collect()
    except AnalysisException:  # nothing stored yet
        return {}
    return {r["load"]: (r["since"], r["until"]) for r in rows}


def live_ranges(loads: dict[int, Range]) -> dict[int, list[Range]]:
    """What later loads have left of each load's range."""
    live: dict[int, list[Range]] = {}
    for load in sorted(loads, reverse=True):
        parts = [loads[load]]
        for later in live:
            a, b = loads[later]
            parts = [p for lo, hi in parts for p in ((lo, min(hi, a)), (max(lo, b), hi)) if p[0] < p[1]]
        live[load] = parts
    return live


def _within(time_col: str, limits: Range) -> Column:
    found = F.lit(True)
    if limits[0] != FIRST:
        found &= F.col(time_col) >= F.timestamp_micros(F.lit(limits[0]))
    if limits[1] != LAST:
        found &= F.col(time_col) < F.timestamp_micros(F.lit(limits[1]))
    return found


def read_ranges(
    spark: SparkSession, path: str, schema: T.StructType, time_col: str, loads: Collection[int] | None = None
) -> DataFrame:
    """The rows that count, with their ``month``; with ``loads``, as if only those had been stored."""
    stored = {n: r for n, r in stored_loads(spark, path).items() if loads is None or n in loads}
    live = live_ranges(stored)
    whole = [n for n, parts in live.items() if parts == [stored[n]]]
    counts = F.col("load").isin(whole)
    for n, parts in live.items():
        if n not in whole:
            for part in parts:
                counts |= (F.col("load") == n) & _within(time_col, part)
    full = T.StructType([*schema.fields, T.StructField("month", T.StringType()), T.StructField("load", T.IntegerType())])
    return spark.read.schema(full).parquet(posixpath.join(path, "rows")).where(counts).drop("load")
