"""SparkSession setup for the CLI and tests.

These settings only tune performance and do not affect results. The library does not apply them to
a caller-provided session, so pass `SETTINGS` to the builder when creating your own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming jobs also apply these to the cloned session that runs their micro-batches.
BATCH_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let tasks that write to few partitions keep one writer open per partition to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

SETTINGS = {
    **BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "postpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
