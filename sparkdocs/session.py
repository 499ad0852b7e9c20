"""Spark session setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Store streaming state on disk so it can exceed the executor heap. Required by stateful processors.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Let a join reuse a partitioning on a subset of its keys. Don't set session-wide: it prevents splitting skewed keys.
PARTIAL_KEY_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With thousands of partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Apply window limits before the shuffle even for deep pagination.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # One job generates more classes than the default cache holds, so streams would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_STATE_SETTINGS,
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description on every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "sparkdocs", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
