"""Session helpers: the UTC rule and the shared folder for stored tables."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "faultline", **conf: str) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time zone (days and hours are UTC), adaptive execution on so
    shuffle partitions are coalesced and skewed joins split at run time, and no
    web UI.  Extra ``conf`` entries are passed through.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Keep generated stage code small enough for the JVM to compile: a
        # lookup-plus-fan-out stage otherwise runs interpreted.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Day and hour buckets are UTC; pin the session zone before building them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables (event store, rollups, books, alerts, stream state) live
    under it, so every executor and a restarted job see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its tables in a fresh local folder;
        # a cluster must name a shared one.
        root = tempfile.mkdtemp(prefix="faultline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``store_path(spark, 'rollups')``."""
    return posixpath.join(shared_root(spark), "faultline", *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the checkpoint folder and return a DataFrame
    reading it, computing ``df`` once.

    A reliable checkpoint writes in a job of its own; keeping the rows while it
    runs stops that job from recomputing them.  A lost executor later rereads
    the written files instead of replaying the lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
