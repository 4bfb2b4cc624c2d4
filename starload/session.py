"""Spark session configuration for CLI jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "starload") -> SparkSession.Builder:
    """Return a builder with the library's settings. Set master, memory and partition counts via ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
