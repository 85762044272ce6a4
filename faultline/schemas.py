"""Declared schemas and the segment vocabulary shared by every job.

Nothing is inferred from files: events and dimension snapshots are read with
these schemas, so a file with a drifted type fails at read time instead of
silently changing a rollup.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("geo_device_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("ad_format", T.StringType()),
        T.StructField("is_filled", T.ByteType()),
        T.StructField("is_impression", T.ByteType()),
        T.StructField("is_click", T.ByteType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def _snapshot_schema(key: str, labels: list[str]) -> T.StructType:
    fields = [T.StructField(key, T.StringType())]
    fields += [T.StructField(name, T.StringType()) for name in labels]
    fields += [
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
    return T.StructType(fields)


# Each dimension table: its key column and its label columns, in table order.
DIMENSION_TABLES: dict[str, tuple[str, list[str]]] = {
    "apps": ("app_id", ["category", "publisher_tier"]),
    "geo_devices": ("geo_device_id", ["region", "country", "device_model", "os_version"]),
    "advertisers": ("advertiser_id", ["vertical", "campaign_type"]),
}

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    name: _snapshot_schema(key, labels) for name, (key, labels) in DIMENSION_TABLES.items()
}

# The nine segment dimensions of the drill-down layer, in their usual order.
DIMENSIONS = [
    "ad_format",
    "category",
    "publisher_tier",
    "region",
    "country",
    "device_model",
    "os_version",
    "vertical",
    "campaign_type",
]

# Dimensions whose labels come from the advertiser table.  An unfilled request
# has no advertiser, so these split traffic into "filled" and "UNFILLED" and
# say nothing useful about fill or render rates.
ADVERTISER_DIMENSIONS = ["vertical", "campaign_type"]

# The seven dimensions scored for fill and render rates.
FILL_DIMENSIONS = [d for d in DIMENSIONS if d not in ADVERTISER_DIMENSIONS]

MEASURES = ["requests", "fills", "impressions", "clicks", "revenue"]

# Label given when an id finds no dimension row valid at event time.
UNKNOWN = "unknown"
# Label given to the advertiser dimensions of a request that was not filled.
UNFILLED = "UNFILLED"
# Driver value of a book cell whose lookup failed; such rows still join.
MISSING_DRIVER = "?"
# The pseudo-segment holding all traffic.
TOTAL_DIMENSION = "TOTAL"
TOTAL_VALUE = "all"
