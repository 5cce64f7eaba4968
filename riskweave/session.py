"""SparkSession setup, tuned for wide feature tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with externally created sessions.
DEFAULT_SPARK_CONF = {
    # A feature build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column operation costs several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master, memory and shared folder come from spark-submit."""
    builder = SparkSession.builder.appName("riskweave")
    return builder.config(map=DEFAULT_SPARK_CONF | dict(conf or {})).getOrCreate()


def get_local_session(
    cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode SparkSession with minimal logging, for tests and trial runs."""
    spark = get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
