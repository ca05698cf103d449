"""Read input tables with their declared schemas. Each table is a Parquet file or folder named ``<table>.parquet``."""

import dataclasses
import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorframe.schemas import TABLE_SCHEMAS
from sensorframe.sources.files import Location


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw engine log and vibration feed."""
    return read_table(spark, data_dir, "sensor_log"), read_table(
        spark, data_dir, "vibration_feed"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Stream a table's existing and new files. Options such as ``maxBytesPerTrigger`` are passed to the file source."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source accepts folders and glob patterns, but not a path to a single file.
        path = posixpath.join(data_dir, "{" + posixpath.basename(path) + "}")
    return spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(path)


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence, schema_ddl: str
) -> DataFrame:
    """Convert job run reports (dataclasses or dicts) to a DataFrame with the fields in `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    rows = [
        report if isinstance(report, dict) else dataclasses.asdict(report)
        for report in reports
    ]
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in schema.names}), schema
    )
