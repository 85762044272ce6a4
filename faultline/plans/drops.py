"""Taking in data drops: the event store and its hourly rollup, kept in step."""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.metrics import hour_of
from faultline.operators.enrich import Dimensions, label_events
from faultline.operators.rollups import rollup_marginal_1h
from faultline.schemas import EVENT_SCHEMA, MEASURES
from faultline.sources.ranges import read_ranges, replace_range

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        *[T.StructField(m, T.DoubleType() if m == "revenue" else T.LongType()) for m in MEASURES],
    ]
)

HOUR = dt.timedelta(hours=1)


@dataclass(frozen=True)
class Drop:
    """All events from ``since`` to before ``until`` (UTC); None leaves an end open."""

    since: dt.datetime | None = None
    until: dt.datetime | None = None

    def rows(self, events: DataFrame, time_col: str = "event_time") -> DataFrame:
        if self.since is not None:
            events = events.where(F.col(time_col) >= F.lit(self.since))
        if self.until is not None:
            events = events.where(F.col(time_col) < F.lit(self.until))
        return events

    def whole_hours(self) -> Drop:
        """The hours that the drop touches."""
        since, until = (t and t.replace(minute=0, second=0, microsecond=0) for t in (self.since, self.until))
        return Drop(since, until + HOUR if until != self.until else until)


def read_rollup(spark: SparkSession, path: str, loads: Collection[int] | None = None) -> DataFrame:
    """The stored hourly marginal rollup, with its month."""
    return read_ranges(spark, path, ROLLUP_SCHEMA, "hour", loads)


def take_drop(events: DataFrame, dims: Dimensions, root: str, rollup_path: str, number: int, drop: Drop) -> None:
    """Replace the stored events of the drop's range by ``events``, then sum up
    again the hours that it touches; other hours are neither read nor written.

    Drops count from 1.  A corrected or redelivered drop takes the next number.
    """
    path, spark = posixpath.join(root, "events"), events.sparkSession
    hour = hour_of("event_time")
    placed = drop.rows(events).repartitionByRange(hour, "app_id", "event_time")
    replace_range(placed, path, number, "event_time", drop.since, drop.until)
    hours = drop.whole_hours()
    stored = hours.rows(read_ranges(spark, path, EVENT_SCHEMA, "event_time", range(1, number + 1)))
    replace_range(rollup_marginal_1h(label_events(stored, dims)), rollup_path, number, "hour", hours.since, hours.until)
