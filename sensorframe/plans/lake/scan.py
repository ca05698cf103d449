"""Read the sensor feeds from a file-based data lake."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.measures import LOG, TEMP, VIBRATION
from sensorframe.operators.records import flatten, union_by_name
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.lake import (
    DateRange,
    land_deliveries,
    parse_lake,
    read_lake_readings,
)
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_table


def create_scratch_lake(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> str:
    """Write the delivered files to a scratch lake, optionally filtered by partition date, and return its path."""
    lake_path = new_scratch_path(spark, "lake")
    files = read_table(spark, data_dir, "lake_files")
    land_deliveries(
        (
            files.filter(F.col("folder_date").between(*date_range))
            if date_range
            else files
        ),
        lake_path,
    )
    return lake_path


def summarise_lake(
    spark: SparkSession, lake_path: str, date_range: DateRange | None = None
) -> DataFrame:
    """Return the reading count and the first and last event times per date partition, feed and machine."""
    readings = union_by_name(
        read_lake_readings(spark, lake_path, feed, date_range).withColumn(
            "feed", F.lit(feed)
        )
        for feed in (LOG, VIBRATION)
    )
    return readings.groupBy("folder_date", "feed", MACHINE_ID).agg(
        F.count("*").alias("reading_count"),
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
    )


def scan_lake_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 3, 2),
    end_date: dt.date = dt.date(2026, 3, 3),
) -> DataFrame:
    """Summarise each machine's readings in an inclusive range of date partitions, pruning all other partitions."""
    return summarise_lake(
        spark,
        create_scratch_lake(spark, data_dir, (start_date, end_date)),
        (start_date, end_date),
    )


def scan_partitioned_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's machines and readings per date partition and feed."""
    per_machine = summarise_lake(spark, create_scratch_lake(spark, data_dir))
    return per_machine.groupBy("folder_date", "feed").agg(
        F.count("*").alias("machine_count"),
        F.sum("reading_count").alias("reading_count"),
    )


def read_valid_records(spark: SparkSession, lake_path: str, feed: str) -> DataFrame:
    """Read a feed's valid records with parsed timestamps, otherwise preserving the raw structure and values."""
    valid_lines = parse_lake(spark, lake_path, feed).filter(F.isnull("problem"))
    timestamped = valid_lines.withColumn(
        "record", F.col("record").withField("timestamp", F.col(EVENT_TIME))
    )
    return timestamped.select("record.*", "folder_date")


def scan_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw nested log records that match the declared schema and have a machine ID and timestamp."""
    return read_valid_records(spark, create_scratch_lake(spark, data_dir), LOG)


def scan_csv_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw vibration records that match the declared schema and have a machine ID and timestamp."""
    return read_valid_records(spark, create_scratch_lake(spark, data_dir), VIBRATION)


def flatten_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log records' metrics into top-level columns, leaving the metadata nested."""
    return flatten(scan_json_logs(spark, data_dir), ["metrics"]).withColumnRenamed(
        TEMP.field, TEMP.column
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the timestamp, machine ID and measures of the lake's log records."""
    return flatten_metrics(spark, data_dir).drop("metadata", "folder_date")
