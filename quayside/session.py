"""SparkSession configuration tuned for the library's jobs. Results do not depend on any of these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use the standard Parquet timestamp type for warehouse compatibility.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions earlier than the defaults of five times the median and 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting wide rows when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A micro-batch generates more classes than the default cache size of 100, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming deduplication tracks every row that may be redelivered, so its state can exceed memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a Python stack trace for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
