"""Recommended Spark session configuration for these jobs. The library does not require it."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Each micro-batch runs several small queries. With a codegen cache large enough for all their classes,
    # and one class loader shared by all streams, each class is compiled once instead of in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Allow adaptive query execution to also coalesce the near-empty partitions of small cached tables.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every column costs more than planning these small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder with ``SETTINGS``. The master, the resources and ``spark.checkpoint.dir`` are the caller's."""
    return SparkSession.builder.appName("streamtally").config(map=SPARK_CONFIG)
