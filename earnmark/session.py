"""Spark session configuration for the payout jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Late payments are always accepted, so streaming state never expires and must be kept off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
RECOMMENDED_CONF = {
    # AQE sizes shuffles and broadcasts from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Without a snapshot, only a Bloom filter on the month's ids keeps historical rows out of shuffles.
    # These settings allow an 8 MB filter, for about eight million ids instead of one million.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**23),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**23),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
    **STATE_STORE_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than planning a payout.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A payout compiles a few hundred generated classes, many repeatedly. These settings enable reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("earnmark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(overrides or {})}).getOrCreate()
