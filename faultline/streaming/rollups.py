"""Keeping rollups and alerts current while ad requests arrive.

No watermark and no state store: every micro-batch's partial sums are written
under their own batch id with dynamic partition overwrite, and readers add the
partials up; older ones are merged as they pile up.  So a row that arrives hours late still counts in its own minute
or hour; a replayed micro-batch rewrites the same partition instead of adding
twice; and a restart resumes from the query's checkpoint without loss.
Dimension tables are static lookups, broadcast into each micro-batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators import detect, expected
from faultline.operators.enrich import Dimensions, attach_labels, label_events
from faultline.operators.rollups import merge_rollups, rollup_marginal_1h, rollup_pair_1h, rollup_totals_1m, PAIR_MEASURES
from faultline.schemas import EVENT_SCHEMA, MEASURES
from faultline.sources.partials import FAN_IN, batch_source, merge_batches, read_partials, stored_parts, write_partials
from faultline.sources.tables import normalize_events, write_partitions


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ad requests landing as Parquet files under ``path`` (a folder or a glob),
    read with the declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return normalize_events(reader.parquet(path))


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: file stream sources watch folders or
    patterns, not bare files."""
    return path[:-1] + "[" + path[-1] + "]"


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], once: bool = True) -> StreamingQuery:
    """Run ``handle`` on every micro-batch; with ``once`` process what is
    available and stop.  Progress is kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def keep_sums(
    stream: DataFrame,
    store: str,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    measures: list[str],
    folder: str = "partials",
    once: bool = True,
    after: Callable[[DataFrame], None] | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep the sums that ``build`` makes of its input current for a whole stream.

    The last key is the time of a row.  Each micro-batch is read once: its sums
    are stored, then handed to ``after`` if given.  Returns the merged sums.
    """
    spark, path = stream.sparkSession, posixpath.join(store, folder)
    schema = build(spark.createDataFrame([], EVENT_SCHEMA)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, path, schema, keys, measures, keys[-1], batch_id, fan_in)
        source = batch_source(batch_id, batch_id)
        write_partials(build(batch), path, source, keys[-1])
        if after:
            after(read_partials(spark, path, schema, [p for p in stored_parts(spark, path) if p[1] == source]))

    run_batches(stream, posixpath.join(store, "_checkpoint"), handle, once)
    return merge_rollups(read_partials(spark, path, schema), keys, measures).select(*keys, *measures)


def stream_totals_1m(stream: DataFrame, store: str, once: bool = True, fan_in: int = FAN_IN) -> DataFrame:
    """Per-minute totals maintained from the stream; partials merged on read."""
    return keep_sums(stream, store, rollup_totals_1m, ["minute"], MEASURES, once=once, fan_in=fan_in)


def stream_marginal_1h(stream: DataFrame, dims: Dimensions, store: str, once: bool = True) -> DataFrame:
    """Hourly marginal rollup maintained from the stream, each row labelled on
    arrival with the snapshot valid at its event time.  Partials share the
    rollup store with backfills (see ``faultline.plans.backfill``)."""

    def build(batch: DataFrame) -> DataFrame:
        return rollup_marginal_1h(label_events(batch, dims))

    return keep_sums(stream, store, build, ["dimension", "value", "hour"], MEASURES, "rollup", once)


def stream_pair_1h(
    stream: DataFrame, dims: Dimensions, store: str, a: str = "os_version", b: str = "country", once: bool = True
) -> DataFrame:
    """Hourly rollup of two crossed geo/device dimensions maintained from the stream."""

    def build(batch: DataFrame) -> DataFrame:
        return rollup_pair_1h(attach_labels(batch, dims, "geo_devices", [a, b]), a, b)

    return keep_sums(stream, store, build, [a, b, "hour"], PAIR_MEASURES, once=once)


def stream_alerts(
    stream: DataFrame,
    dims: Dimensions,
    price_book: DataFrame,
    fill_book: DataFrame,
    store: str,
    once: bool = True,
    **thresholds,
) -> DataFrame:
    """Fill, render and price alerts kept current while data lands.

    Each micro-batch adds its expected-value partial sums, then the days it
    touched are rescored from all their partials and their alert partitions
    rewritten -- a day with no alert left gets an empty marker so an alert that
    stopped holding disappears.  Other days are not touched.  Books are static
    inputs.
    """
    spark = stream.sparkSession
    sums_path, alert_path = posixpath.join(store, "expected_1d"), posixpath.join(store, "alerts")
    keys = ["dimension", "value", "day"]

    def build(batch: DataFrame) -> DataFrame:
        return expected.expected_daily(batch, dims, price_book, fill_book)

    shape = build(spark.createDataFrame([], EVENT_SCHEMA))
    measures = [c for c in shape.columns if c not in keys]

    def alerts_of(daily: DataFrame) -> DataFrame:
        revenue, fills = expected.split_expected(daily)
        return detect.score_alerts(fills, revenue, **thresholds)

    def rescore(batch_sums: DataFrame) -> None:
        touched = [r["day"] for r in batch_sums.select("day").distinct().collect()]
        if not touched:
            return
        days = read_partials(spark, sums_path, shape.schema).where(F.col("day").isin(touched))
        alerts = alerts_of(merge_rollups(days, keys, measures))
        markers = spark.createDataFrame([(d,) for d in touched], "day date")
        for c in detect.ALERT_COLUMNS[1:]:
            markers = markers.withColumn(c, F.lit(None).cast(alerts.schema[c].dataType))
        write_partitions(alerts.unionByName(markers), alert_path, ["day"])

    # The table exists before the first batch, so a stream without rows has no alerts.
    none = alerts_of(shape)
    write_partitions(none, alert_path, ["day"])
    keep_sums(stream, store, build, keys, measures, "expected_1d", once, rescore)
    return spark.read.schema(none.schema).parquet(alert_path).where(F.col("metric").isNotNull()).select(*detect.ALERT_COLUMNS)
