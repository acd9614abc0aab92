"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast,
# partition coalescing and skew-join splitting), UTC timestamps, and ANSI SQL.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes. Shuffles start wide
# and adaptive execution coalesces them to about 256 MB per task, so no task
# holds more than fits comfortably in executor memory; skewed partitions over
# 512 MB are split; dimensions up to 256 MB measured size are broadcast; input
# splits are 256 MB; the streaming state store keeps its state in RocksDB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "paymart", master: str | None = None, conf: dict | None = None, cluster: bool = False
) -> SparkSession:
    """Create or reuse a session with the default settings, plus ``conf`` overrides.

    ``cluster`` adds ``CLUSTER_CONF`` for large inputs on many executors.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate files write below it, so
    every executor sees the same files and a lost executor loses nothing.
    When the setting is absent, the session's warehouse folder (where the
    catalog keeps its tables, shared storage on a cluster) is used instead.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paymart_work"
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's own output."""
    return "/".join([checkpoint_root(spark), "paymart", *parts])
