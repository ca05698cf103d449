"""Export readings to the data lake's record schemas and file formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName
from sensorframe.functions.times import iso_text, utc_date
from sensorframe.measures import LOG, LOG_MEASURES, VIB, VIBRATION
from sensorframe.operators.records import flatten, nest_columns, with_time_keys
from sensorframe.schemas import EVENT_TIME, LOG_STRUCTS, MACHINE_ID
from sensorframe.sources.deliveries import EXTENSIONS
from sensorframe.sources.feeds import readings, select_timestamped_rows, to_typed_rows
from sensorframe.sources.lake import read_lake_records, write_lake_records
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_table

# Factory default logger metadata.
DEFAULT_FIRMWARE = "v2.1.4"
DEFAULT_PROTOCOL = "OPC-UA"


def _select_export_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        iso_text(EVENT_TIME).alias("timestamp"),
        MACHINE_ID,
        *columns,
        utc_date(EVENT_TIME).alias("folder_date"),
    )


def log_records(
    log: DataFrame,
    firmware: ColumnOrName = "firmware",
    protocol: ColumnOrName = "protocol",
) -> DataFrame:
    """Convert timestamped log rows to nested records with a ``folder_date`` partition column."""
    structs = {
        "metadata": {"firmware": firmware, "protocol": protocol},
        "metrics": {measure.field: measure.column for measure in LOG_MEASURES},
    }
    return _select_export_columns(
        nest_columns(select_timestamped_rows(log), structs), *structs
    )


def vibration_records(vibration: DataFrame) -> DataFrame:
    """Convert timestamped vibration rows to records with a ``folder_date`` partition column."""
    return _select_export_columns(select_timestamped_rows(vibration), VIB.field)


def export_feed(
    df: DataFrame, feed: str, lake_path: str, compress: bool = False
) -> DataFrame:
    """Overwrite a feed's lake files with its timestamped rows, gzipped if `compress` is set, and read them back."""
    write_lake_records(
        {LOG: log_records, VIBRATION: vibration_records}[feed](df),
        lake_path,
        feed,
        compress,
    )
    # Quoted CSV fields may contain line breaks.
    return read_lake_records(
        df.sparkSession, lake_path, feed, multiLine=feed == VIBRATION
    )


def export_logs_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as nested, gzipped, date-partitioned JSON Lines with explicit nulls, and read it back."""
    records = export_feed(
        read_table(spark, data_dir, "sensor_log"),
        LOG,
        new_scratch_path(spark, "lake"),
        compress=True,
    )
    flattened = flatten(
        records.select("folder_date", "timestamp", MACHINE_ID, *LOG_STRUCTS),
        LOG_STRUCTS,
    )
    return flattened.withColumnsRenamed(
        {"folder_date": "partition_date", "timestamp": "timestamp_text"}
    )


def export_vibration_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vibration feed as date-partitioned CSV with headers, and read it back."""
    records = export_feed(
        read_table(spark, data_dir, "vibration_feed"),
        VIBRATION,
        new_scratch_path(spark, "lake"),
    )
    return to_typed_rows(records).select(
        F.col("folder_date").alias("partition_date"), EVENT_TIME, MACHINE_ID, VIB.column
    )


def _summarise_export(df: DataFrame, feed: str) -> DataFrame:
    records = export_feed(
        df, feed, new_scratch_path(df.sparkSession, "lake"), compress=True
    )
    return records.groupBy("folder_date").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull(MACHINE_ID)).alias("records_without_machine"),
    )


def sink_jsonl_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as gzipped JSON Lines and return record counts per date partition."""
    return _summarise_export(read_table(spark, data_dir, "sensor_log"), LOG)


def sink_csv_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vibration feed as gzipped CSV and return record counts per date partition."""
    return _summarise_export(read_table(spark, data_dir, "vibration_feed"), VIBRATION)


def flatten_sensor_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """The log as flat typed columns. Invalid time text gives a null time, or fails the job if `strict`."""
    typed_rows = to_typed_rows(read_table(spark, data_dir, "sensor_log"), strict)
    return typed_rows.select(
        EVENT_TIME, MACHINE_ID, *(measure.column for measure in LOG_MEASURES)
    )


def nest_log_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamped log rows to the lake's nested schema, preserving each row's metadata."""
    return log_records(read_table(spark, data_dir, "sensor_log"))


def nest_log_records(
    spark: SparkSession,
    data_dir: str,
    firmware: str = DEFAULT_FIRMWARE,
    protocol: str = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Convert flat readings to the nested log schema, using the same metadata for every row."""
    records = log_records(
        read_table(spark, data_dir, "sensor_log"), F.lit(firmware), F.lit(protocol)
    )
    return records.withColumnRenamed("timestamp", "timestamp_text").drop("folder_date")


def delivery_path(feed: str) -> Column:
    """Where a machine delivers a row that has its time keys, like ``date=2026-03-01/EXV-7_vibration_0700.csv``."""
    file_stem = F.concat_ws("_", MACHINE_ID, F.lit(feed), "hour_label")
    return F.concat(
        F.lit("date="), "date_key", F.lit("/"), file_stem, F.lit(f".{EXTENSIONS[feed]}")
    )


def format_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key, hour label, ISO string and lake path for each machine's distinct vibration timestamps."""
    timestamps = (
        readings(read_table(spark, data_dir, "vibration_feed"))
        .select(MACHINE_ID, EVENT_TIME)
        .distinct()
    )
    return with_time_keys(timestamps, EVENT_TIME).withColumn(
        "lake_path", delivery_path(VIBRATION)
    )
