"""The stored hourly marginal rollup: streamed partials, backfills and reads.

Streams, backfills and other loads write partial sums to one store (see
``faultline.sources.partials``).  A backfill is rebuilt from every stored event of
its months, so it replaces the partials that were there before it; all others,
later ones included, are added up on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faultline.operators.enrich import Dimensions, label_events
from faultline.operators.rollups import merge_rollups, rollup_marginal_1h
from faultline.schemas import EVENT_COLUMNS, MEASURES
from faultline.sources.partials import live_parts, read_partials, stored_parts, write_partials
from faultline.sources.tables import read_event_store, write_partitions

BACKFILL = "backfill"

ROLLUP_STORE_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("fills", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def write_rollup_partials(rollup: DataFrame, path: str, source: str) -> None:
    """Store hourly marginal sums under ``source``, replacing that source's months."""
    write_partials(rollup, path, source, "hour")


def read_rollup_store(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The merged hourly marginal rollup, without the partials that a backfill replaced."""
    parts = [p for p in live_parts(spark, path) if months is None or p[0] in months]
    return merge_rollups(read_partials(spark, path, ROLLUP_STORE_SCHEMA, parts), ["dimension", "value", "hour"])


def stored_months(spark: SparkSession, events_path: str) -> list[str]:
    """Months present in the event store (one small distinct over partition values)."""
    rows = read_event_store(spark, events_path).select("month").distinct().collect()
    return sorted(r["month"] for r in rows)


def backfill_marginal(
    spark: SparkSession, events_path: str, rollup_path: str, dims: Dimensions, months: list[str] | None = None
) -> DataFrame:
    """Rebuild the hourly marginal rollup of ``months`` from stored events.

    Reads only those month partitions of the event store, replaces only those
    months in the rollup store, with all partials stored so far, and
    returns the stored rollup of those months.  Running it twice gives the
    same rows.
    """
    months = months if months is not None else stored_months(spark, events_path)
    events = read_event_store(spark, events_path, months).select(*EVENT_COLUMNS)
    rollup = rollup_marginal_1h(label_events(events, dims))
    covered = [p for p in stored_parts(spark, rollup_path) if p[0] in months and p[1] != BACKFILL]
    write_rollup_partials(rollup, rollup_path, BACKFILL)
    write_partitions(spark.createDataFrame(covered, "month string, source string"), f"{rollup_path}_covered", ["month"])
    return read_rollup_store(spark, rollup_path, months).select("dimension", "value", "hour", *MEASURES)
