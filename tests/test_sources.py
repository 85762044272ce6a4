"""Readers and writers: declared schemas, CSV label drops, input spreading."""

import os
import tempfile

from faultline.schemas import EVENT_SCHEMA, SNAPSHOT_SCHEMAS
from faultline.sources import tables

from .conftest import data_dir


def test_label_snapshots_load_from_csv_with_header(spark):
    folder = data_dir("sf0.01")
    src = spark.read.parquet(f"{folder}/apps.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "apps")
    src.write.option("header", True).csv(out)
    back = tables.read_snapshots(spark, out, "apps", fmt="csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in SNAPSHOT_SCHEMAS["apps"]]
    assert back.count() == src.count()
    assert back.exceptAll(src.select(*back.columns)).count() == 0


def test_events_are_read_with_the_declared_schema(spark):
    ev = tables.read_events(spark, tables.table_path(data_dir("sf0.001"), "ad_events"))
    assert [f.name for f in ev.schema.fields] == [f.name for f in EVENT_SCHEMA.fields]
    assert ev.where("advertiser_id IS NULL").count() == 0
