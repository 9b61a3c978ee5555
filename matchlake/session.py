"""A Spark session tuned for these jobs. Job results do not depend on this configuration."""

from pyspark.sql import SparkSession

# Static options that Spark reads only at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Chunks, batches and iterations repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults that the cluster configuration or the caller can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The data is highly compressible, so even a small split or shuffle partition justifies a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike legacy INT96, this encoding has the statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying any additional Spark options."""
    builder = SparkSession.builder.appName("matchlake").config(
        map=_STARTUP_CONFIG | (options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key) and key not in (options or {}):
            spark.conf.set(key, value)
    return spark
