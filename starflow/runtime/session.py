"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A table has a few dozen directories, which are faster to list on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("starflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
