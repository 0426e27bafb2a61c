"""SparkSession setup for the CLI, scripts and tests."""

from pyspark.sql import SparkSession

# These must be set before Spark starts, so only the caller's settings can override them.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down planning for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single mart micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Each default applies only if not set by the caller, spark-submit or spark-defaults.conf.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has no TTL, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(
    app_name: str = "playledger", **settings: str
) -> SparkSession:
    """Get or create a SparkSession with the given Spark settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_CONFIG.items():
        if name not in settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
