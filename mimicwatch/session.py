"""SparkSession builders with configuration tuned for these jobs.

These settings only affect performance; the library returns the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries rerun the same plans, so cache all of their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Listing thousands of local directories on the driver is faster than starting a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # On a local filesystem, the default manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("mimicwatch")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        {**_LOCAL_SETTINGS, "spark.master": f"local[{cores}]", **(settings or {})}
    )
