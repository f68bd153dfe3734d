"""Spark session configuration tuned for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These settings affect only performance, not results.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site per column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A warehouse build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "starmart") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF`. The caller configures master, memory and credentials."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
