"""Spark session factory with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "nightledger",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Concurrent writers avoid a sort when writing to two output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # One run generates more classes than the default cache holds, and every micro-batch needs them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loading the ICU tables delays the first lower() call in each JVM by several seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    return SparkSession.builder.config(
        map={**DEFAULTS, **(settings or {})}
    ).getOrCreate()
