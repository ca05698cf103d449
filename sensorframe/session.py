"""Spark session setup for the CLI. The library itself runs in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sensor data compresses to a few bytes per row, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep per-machine sketches in a hash table instead of falling back to sort aggregation at 128 machines per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Loads and micro-batches repeat the same plans, with more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, overridden by `settings`. `master` defaults to the launcher's."""
    builder = SparkSession.builder.appName("sensorframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
