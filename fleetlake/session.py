"""Spark session setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings can only be set at session startup.
STARTUP_CONFIG = {
    # Disable the Spark UI unless explicitly requested.
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only affect performance, never results.
TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off-heap and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``TUNING_CONFIG`` for keys that are not already set.

    The master, catalogs, object store endpoints and credentials come from ``spark-submit``,
    ``spark-defaults.conf`` or ``settings``. Only ``settings`` overrides ``STARTUP_CONFIG``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    existing_config = spark.conf.getAll
    for key, value in TUNING_CONFIG.items():
        if key not in existing_config:
            spark.conf.set(key, value)
    return spark
