"""Spark session configuration for the jobs. These settings affect performance only, not results."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state can hold one row per customer, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A run compiles several hundred codegen stages, which every load or batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "nightledger") -> SparkSession.Builder:
    """Return a builder with :data:`SPARK_CONFIG`. The cluster sets master, resources and ``spark.checkpoint.dir``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
