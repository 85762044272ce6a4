"""Stored sums that follow their input files.

A table of sums by hour or day is built once from all events.  When event files
are added, only the days that they touch are summed again, each stretch of days
as a load that replaces what the table held for it.  Late rows in a new file
thus update their own days, and rows are never counted twice.  If a file was
replaced or removed, the table is built anew.

Beside its rows a table keeps the list of files it was built from.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.plans.inputs import Inputs
from faultline.sources.ranges import read_ranges, replace_range, stored_loads
from faultline.sources.tables import read_events

DAY = dt.timedelta(days=1)


def known_version(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Version of the event files that a table was last built from, and its last load."""
    try:
        row = spark.read.schema("version string, load int").parquet(posixpath.join(path, "current")).first()
    except AnalysisException:  # never completed
        return None
    return row and (row["version"], row["load"])


def mark_current(inputs: Inputs, path: str, load: int) -> None:
    """Note that the table now holds all events of the input files as they are."""
    files = posixpath.join(path, "files", f"load={load}")
    inputs.event_files().write.mode("overwrite").parquet(files)
    mark = inputs.spark.range(1).select(F.lit(inputs.events_version()).alias("version"), F.lit(load).alias("load"))
    mark.coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "current"))


def stretches(days: Iterable[dt.date]) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """Runs of consecutive days as UTC times, the end not included."""
    first = last = None
    for day in [*sorted(days), None]:
        if last is not None and day != last + DAY:
            yield tuple(dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first, last + DAY))
            first = None
        first, last = first or day, day


def new_days(inputs: Inputs, path: str, load: int) -> list[dt.date] | None:
    """Days with events in files added since ``load``; None if other files changed.

    Only the event times of the new files are read."""
    spark, files = inputs.spark, inputs.event_files()
    known = spark.read.schema(files.schema).parquet(posixpath.join(path, "files", f"load={load}"))
    if known.join(files, files.columns, "left_anti").limit(1).count():
        return None
    added = [r["path"] for r in files.join(known, files.columns, "left_anti").select("path").collect()]
    times = read_events(spark, *added).where("event_time is not null").select(F.to_date("event_time").alias("day"))
    return [r["day"] for r in times.distinct().collect()]


def keep_current(inputs: Inputs, path: str, build: Callable[[DataFrame], DataFrame], time_col: str) -> None:
    """Bring the table at ``path`` up to date with the input folder's event files.

    ``build`` sums events up by hour or day; ``time_col`` is its time column."""
    spark, known = inputs.spark, known_version(inputs.spark, path)
    if known and known[0] == inputs.events_version():
        return
    load = max(stored_loads(spark, path), default=-1) + 1
    days = new_days(inputs, path, known[1]) if known else None
    if days is None:
        replace_range(build(inputs.events()), path, load, time_col)
    else:
        for since, until in stretches(days):
            touched = inputs.events().where((F.col("event_time") >= F.lit(since)) & (F.col("event_time") < F.lit(until)))
            replace_range(build(touched), path, load, time_col, since, until)
            load += 1
        load -= 1
    mark_current(inputs, path, max(load, 0))


def read_current(spark: SparkSession, path: str, time_col: str) -> DataFrame:
    """All rows of the table."""
    stored = spark.read.parquet(posixpath.join(path, "rows", f"load={min(stored_loads(spark, path))}")).schema
    schema = T.StructType([f for f in stored.fields if f.name != "month"])
    return read_ranges(spark, path, schema, time_col).drop("month")
