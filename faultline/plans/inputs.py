"""Where a job's inputs come from: a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.enrich import Dimensions, label_events
from faultline.schemas import DIMENSION_TABLES, UNFILLED
from faultline.session import use_utc
from faultline.sources.tables import read_events, read_snapshots, table_path


@dataclass
class Inputs:
    """The ad-request table and the three dimension tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _dims: Dimensions | None = field(default=None, repr=False)
    _events: DataFrame | None = field(default=None, repr=False)
    _versions: dict[tuple[str, ...], str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def _files(self, *names: str) -> DataFrame:
        """Path, modification time and size of the tables' files; only listed, not read."""
        parts = [
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(self.data_dir, name))
            for name in names
        ]
        return functools.reduce(DataFrame.unionByName, [p.select("path", "modificationTime", "length") for p in parts])

    def _version_of(self, *names: str) -> str:
        """A value that changes whenever a file of these tables does."""
        if names not in self._versions:
            mark = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
            found = self._files(*names).agg(mark, F.count("*")).first()
            self._versions[names] = hashlib.sha1(str(found).encode()).hexdigest()[:12]
        return self._versions[names]

    def version(self) -> str:
        return self._version_of("ad_events", *DIMENSION_TABLES)

    def events_version(self) -> str:
        return self._version_of("ad_events")

    def labels_version(self) -> str:
        return self._version_of(*DIMENSION_TABLES)

    def event_files(self) -> DataFrame:
        return self._files("ad_events")

    def events(self) -> DataFrame:
        if self._events is None:
            self._events = read_events(self.spark, table_path(self.data_dir, "ad_events"))
        return self._events

    def snapshots(self, table: str) -> DataFrame:
        return read_snapshots(self.spark, table_path(self.data_dir, table), table)

    def raw_dimensions(self) -> dict[str, DataFrame]:
        return {name: self.snapshots(name) for name in DIMENSION_TABLES}

    def dims(self) -> Dimensions:
        if self._dims is None:
            self._dims = Dimensions.prepare(self.raw_dimensions())
        return self._dims

    def labelled(self, unfilled: str | None = UNFILLED, current: bool = False) -> DataFrame:
        """Events with the nine segment labels valid at event time (or today's)."""
        return label_events(self.events(), self.dims(), unfilled=unfilled, current=current)
