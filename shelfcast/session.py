"""Spark session configuration for the shelfcast jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size. Stages that exceed it, such as wide
    # feature projections, run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up unreferenced checkpoints while the application is running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF`. Set master, memory and directories via `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
