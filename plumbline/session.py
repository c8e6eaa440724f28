"""SparkSession configuration tuned for the library."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Recording a Python call site for each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # At the default size, one job over a few tables would evict the entire codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid sorting rows by destination when writing the clean and quarantine tables.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def session_builder(name: str = "plumbline") -> SparkSession.Builder:
    """Return a builder with optional performance tuning. The master is left to ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)
