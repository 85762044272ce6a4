"""Readers and writers for the event store, the dimension store and derived tables.

Every stored table is Parquet.  Writes either replace a whole derived table
(``refresh_table``) or replace only the partitions present in the written data
(``write_partitions``), so a rerun never doubles a table and other partitions
stay untouched.
"""

from __future__ import annotations

import functools
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from faultline.functions.metrics import hour_of, month_of
from faultline.schemas import DIMENSION_TABLES, EVENT_COLUMNS, EVENT_SCHEMA, SNAPSHOT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``, the layout of a folder of input tables."""
    return posixpath.join(data_dir, f"{name}.parquet")


def normalize_events(events: DataFrame) -> DataFrame:
    """The nine declared columns, with a NULL advertiser id read as '' (unfilled)."""
    return events.select(
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c == "advertiser_id" else F.col(c).cast(EVENT_SCHEMA[c].dataType)
            for c in EVENT_COLUMNS
        ]
    )


def read_events(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw ad requests from Parquet with the declared schema, nothing inferred."""
    return normalize_events(spark.read.schema(EVENT_SCHEMA).parquet(*paths))


def read_snapshots(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One dimension table holding all its label snapshots.

    ``fmt='csv'`` reads a CSV with a header: all-string labels plus the two
    validity timestamps, as label drops are often delivered.
    """
    schema = SNAPSHOT_SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # CSV cannot tell an empty field from a missing one; labels are never
        # missing, so an empty label field is the empty label '' (unlabelled).
        key, labels = DIMENSION_TABLES[table]
        raw = reader.option("header", True).csv(path)
        return raw.select(key, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in labels], "valid_from", "valid_to")
    return reader.parquet(path)


def overlapping_ranges(snapshots: DataFrame, key: str) -> DataFrame:
    """Rows whose validity range overlaps the next row of the same id."""
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return (
        snapshots.select(key, "valid_from", "valid_to", nxt.alias("next_from"))
        .where(F.col("next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from"))))
    )


class AmbiguousSnapshotsError(ValueError):
    """A dimension id has two rows with the same start, so neither is the newer one."""


def validate_snapshots(tables: dict[str, DataFrame], sample: int = 5) -> None:
    """Fail with a report when an id has two rows that start at the same time.

    Only a count and the first ``sample`` of them per table reach the driver."""
    problems = []
    for name, df in tables.items():
        key = DIMENSION_TABLES[name][0]
        bad = df.groupBy(key, "valid_from").count().where("count > 1")
        rows = bad.orderBy(key, "valid_from").limit(sample).collect()
        if rows:
            listed = "; ".join(f"{r[key]!r} has {r['count']} rows from {r['valid_from']}" for r in rows)
            problems.append(f"{name}: {bad.count()} ids and starts, e.g. {listed}")
    if problems:
        raise AmbiguousSnapshotsError("dimension rows with the same start:\n" + "\n".join(problems))


def overlap_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that still hold when a newer row of their id starts: source, id, their
    range, and the start from which lookups take the newer row."""
    parts = [
        overlapping_ranges(df, DIMENSION_TABLES[name][0]).select(
            F.lit(name).alias("source"), F.col(DIMENSION_TABLES[name][0]).alias("id"), "valid_from", "valid_to", "next_from"
        )
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def snapshots_long(tables: dict[str, DataFrame]) -> DataFrame:
    """All snapshots in one long table: source, id, attribute, label, validity."""
    parts = []
    for name, df in tables.items():
        key, labels = DIMENSION_TABLES[name]
        parts.append(
            df.select(
                F.lit(name).alias("source"),
                F.col(key).alias("id"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("label")) for c in labels])),
                "valid_from",
                "valid_to",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "id", "attribute", "label", "valid_from", "valid_to")


DIMENSION_STORE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def store_dimensions(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Validate the snapshots, then replace the dimension store with them.

    Rows with overlapping ranges are stored as they are and reported in a table
    beside the store, ``<path>_overlaps``.  The store is written before any event
    load so lookups never see a half-loaded label set.
    """
    validate_snapshots(tables)
    overlap_report(tables).write.mode("overwrite").parquet(f"{path}_overlaps")
    long = snapshots_long(tables)
    long.write.mode("overwrite").partitionBy("source").parquet(path)
    return read_dimension_store(long.sparkSession, path)


def read_dimension_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIMENSION_STORE_SCHEMA).parquet(path).select(
        "source", "id", "attribute", "label", "valid_from", "valid_to"
    )


EVENT_STORE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("month", T.StringType()), T.StructField("batch", T.StringType())]
)


#: Events behind each file of the event store, which one task sorts.  Counted in
#: rows, as well compressed events take twenty times their stored size in memory.
FILE_ROWS = 2_000_000


def store_events(events: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch of events into the event store.

    Each batch has a folder of its own with a partition per month, so writing a
    batch id again replaces all of it, months that it no longer has included; a
    new batch id appends.  Rows are range-partitioned and sorted by hour, app
    and time, so time filters skip files by Parquet statistics and an app's
    busy hour is split over tasks, whose number grows with that of the events.
    Duplicates are kept: the fact has no event id and a replayed block counts
    twice.
    """
    hour = hour_of("event_time")
    order = ["month", hour, "app_id", "event_time"]
    files = events.count() // FILE_ROWS + 1
    (
        normalize_events(events)
        .withColumn("month", month_of("event_time"))
        .repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(posixpath.join(path, f"batch={batch_id}"))
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path`` (Spark leaves a
    ``_SUCCESS`` marker only after a write commits)."""
    try:
        spark.read.text(posixpath.join(path, "_SUCCESS")).limit(1).collect()
    except AnalysisException:
        return False
    return True


def stored_batches(spark: SparkSession, path: str) -> set[str]:
    """Batch ids present in the event store (partition values only; empty when
    the store does not exist yet)."""
    try:
        rows = read_event_store(spark, path).select("batch").distinct().collect()
    except AnalysisException:
        return set()
    return {r["batch"] for r in rows}


def ensure_batch(events: DataFrame, path: str, batch_id: str) -> None:
    """Store a batch unless the event store already holds it."""
    if batch_id not in stored_batches(events.sparkSession, path):
        store_events(events, path, batch_id)


def read_event_store(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Events from the store, with their month; optionally only some months (pruned)."""
    df = spark.read.schema(EVENT_STORE_SCHEMA).parquet(path)
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str | Column] | None = None) -> None:
    """Replace only the partitions present in ``df``; leave the others untouched.

    With ``sort_cols`` every task sorts its own rows by partition then sort
    columns before writing, so each file is sorted (Parquet statistics can
    skip it) without funnelling a whole partition value through one task.
    """
    out = df
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partitioned(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str | Column]) -> None:
    """Replace a whole partitioned table (a full rebuild), files sorted inside
    each task; the commit leaves the ``_SUCCESS`` marker readers check."""
    df.sortWithinPartitions(*partition_cols, *sort_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def refresh_table(df: DataFrame, path: str) -> None:
    """Replace a whole derived table, so a rerun never doubles it."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
