"""Ingest many small delivered files into one typed Parquet table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.measures import LOG, VIBRATION
from sensorframe.sources.datasets import overwrite_parquet
from sensorframe.sources.deliveries import current_files, filter_files_by_feed
from sensorframe.sources.lines import READING_COLUMNS, parse_lines, split_lines
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_table

FILE_COLUMNS = ("file_id", "folder_date", "file_name")


def parse_files(files: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's files. Only valid lines keep a reading; only invalid lines keep their raw text and file name."""
    parsed = parse_lines(
        split_lines(files.select(*FILE_COLUMNS, "content")), feed
    ).drop("record")
    is_invalid = F.isnotnull("problem")
    error_columns = {
        name: F.when(is_invalid, F.col(name)) for name in ("file_name", "line")
    }
    return parsed.withColumns(
        error_columns
        | {name: F.when(~is_invalid, F.col(name)) for name in READING_COLUMNS[feed]}
    )


def ingest_feed(files: DataFrame, feed: str, output_path: str) -> DataFrame:
    """Parse a feed's current files, overwrite `output_path` in a single write, and return the stored readings.

    Valid lines are written to ``<output_path>/kind=readings``. Invalid lines are written, with their source file and
    error reason, to ``<output_path>/kind=quarantine``. Both tables are partitioned by ``folder_date``.
    """
    parsed = parse_files(current_files(filter_files_by_feed(files, feed)), feed)
    kind = F.when(F.isnull("problem"), "readings").otherwise("quarantine")
    stored = overwrite_parquet(
        parsed.withColumn("kind", kind), output_path, "kind", "folder_date"
    )
    return stored.filter(F.col("kind") == "readings").select(
        "folder_date", *READING_COLUMNS[feed]
    )


def ingest_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lake's nested JSON logs into a flat, typed table, quarantining invalid lines."""
    return ingest_feed(
        read_table(spark, data_dir, "lake_files"), LOG, new_scratch_path(spark, "log")
    )


def ingest_csv_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lake's vibration CSV files into a typed table, quarantining invalid lines."""
    return ingest_feed(
        read_table(spark, data_dir, "lake_files"),
        VIBRATION,
        new_scratch_path(spark, "vibration"),
    )
