"""Spark session configuration for learngain jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, fixed at session startup. The last two reduce planning time: a report run compiles several
# hundred small classes, and call-site capture makes building each column ten times slower.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sheet rows compress to under ten bytes each, so even a small file is worth splitting across cores.
# Streaming summaries never expire their state, so it is stored off-heap in RocksDB.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``options`` override all defaults, and cluster config overrides the SQL defaults."""
    builder = SparkSession.builder.appName("learngain").config(
        map={**_STARTUP_CONFIG, **(options or {})}
    )
    spark = builder.getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
