"""Partial sums of separate loads, merged in steps as a stream's batches pile up.

Layout: ``<path>/month=yyyyMM/source=<s>/``.  Every load has a source of its own
and dynamic partition overwrite, so a load that runs again replaces exactly what
it wrote before; readers add all sources up.

A stream's source names the micro-batches it covers (``stream-<first>-<last>``).
From time to time the sums of neighbouring batches are merged into one wider
source.  Readers then leave the narrower ones out, so what they read grows with
the logarithm of the number of batches.  Only committed batches are merged, those
before the running one; a batch that is replayed finds its own source unmerged.

A backfill replaces the sources that were there before it.  They are listed under
``<path>_covered`` and left out too.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.metrics import month_of
from faultline.operators.rollups import merge_rollups
from faultline.sources.tables import write_partitions

#: Batches that are merged into one, then as many of those, and so on.
FAN_IN = 16

FOLDER = re.compile(r"/month=([^/]+)/source=([^/]+)/[^/]+$")
BATCHES = re.compile(r"stream-(\d+)-(\d+)$")

#: Month and source.
Part = tuple[str, str]


def batch_source(first: int, last: int) -> str:
    return f"stream-{first:010d}-{last:010d}"


def batch_range(source: str) -> tuple[int, int] | None:
    """First and last micro-batch of a stream's source; None for other loads."""
    found = BATCHES.match(source)
    return (int(found[1]), int(found[2])) if found else None


def write_partials(sums: DataFrame, path: str, source: str, time_col: str) -> None:
    """Store a load's sums under ``source``, replacing that source's months."""
    out = sums.withColumn("month", month_of(time_col)).withColumn("source", F.lit(source))
    write_partitions(out, path, ["month", "source"], [time_col])


def stored_parts(spark: SparkSession, path: str) -> list[Part]:
    """All parts in the store, from its folder names alone."""
    try:
        files = spark.read.schema("month string, source string").parquet(path).inputFiles()
    except AnalysisException:  # nothing stored yet
        return []
    return sorted({(m[1], m[2]) for m in map(FOLDER.search, files) if m})


def live_parts(spark: SparkSession, path: str) -> list[Part]:
    """The parts that count: neither merged into a wider one nor replaced by a backfill."""
    parts = stored_parts(spark, path)
    try:
        covered = {tuple(r) for r in spark.read.schema("month string, source string").parquet(f"{path}_covered").select("month", "source").collect()}
    except AnalysisException:  # no backfill yet
        covered = set()
    live = [p for p in parts if batch_range(p[1]) is None]
    streamed = [(month, *batch_range(source)) for month, source in parts if batch_range(source)]
    widest = ("", -1)
    for month, first, last in sorted(streamed, key=lambda p: (p[0], p[1], -p[2])):
        if (month, last) > widest:
            live.append((month, batch_source(first, last)))
            widest = (month, last)
    return [p for p in live if p not in covered]


def read_partials(spark: SparkSession, path: str, schema: T.StructType, parts: list[Part] | None = None) -> DataFrame:
    """Rows of the given parts (default: all that count), with month and source."""
    parts = live_parts(spark, path) if parts is None else parts
    full = T.StructType(
        [f for f in schema.fields if f.name not in ("month", "source")]
        + [T.StructField("month", T.StringType()), T.StructField("source", T.StringType())]
    )
    if not parts:
        return spark.createDataFrame([], full)
    folders = [posixpath.join(path, f"month={month}", f"source={source}") for month, source in parts]
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def merge_batches(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], measures: list[str], time_col: str, batch_id: int,
    fan_in: int = FAN_IN,
) -> None:
    """Before micro-batch ``batch_id``, merge the last ``fan_in`` batches if that
    many are complete; every ``fan_in`` merges, merge those again."""
    width = fan_in
    while batch_id and batch_id % width == 0:
        parts = []
        for month, source in live_parts(spark, path):
            batches = batch_range(source)
            if batches and batch_id - width <= batches[0] and batches[1] < batch_id:
                parts.append((month, source))
        if len(parts) > len({month for month, _ in parts}):
            merged = merge_rollups(read_partials(spark, path, schema, parts), keys, measures)
            write_partials(merged, path, batch_source(batch_id - width, batch_id - 1), time_col)
        width *= fan_in
