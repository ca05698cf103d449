"""Delivery quality checks: late arrivals, duplicates, logger clock faults and firmware history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.times import DAY, HOUR, MINUTE, seconds_between, utc_date
from sensorframe.measures import LOG_MEASURES
from sensorframe.operators.blocks import aggregate_by_timestamp
from sensorframe.operators.ranks import order_statistics
from sensorframe.operators.runs import value_runs
from sensorframe.operators.upsert import keep_max_per_key
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import (
    union_feed_readings,
    apply_per_feed,
    readings,
    to_typed_rows,
)
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds, read_table


def summarise_lateness(
    log: DataFrame, vibration: DataFrame, max_delay_seconds: int = 2 * HOUR
) -> DataFrame:
    """Summarise arrival delays per feed and date partition.

    Includes exact delay percentiles and counts of rows that are early, late, in the wrong partition or missing a
    timestamp.
    """
    keys = ["feed", "folder_date"]
    arrivals = apply_per_feed(
        log,
        vibration,
        lambda df, *_: to_typed_rows(df).select(
            "folder_date", EVENT_TIME, "arrived_at"
        ),
    )
    delay_histogram = materialize(
        arrivals.groupBy(
            *keys, seconds_between(EVENT_TIME, "arrived_at").alias("delay")
        ).agg(
            F.count("*").alias("copies"),
            F.count_if(utc_date(EVENT_TIME) != F.col("folder_date")).alias("misfiled"),
        )
    )
    delay, frequency = F.col("delay"), F.col("copies")
    counts = delay_histogram.groupBy(keys).agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(F.when(delay.isNull(), frequency)).alias("no_time_rows"),
        sum_or_zero(F.when(delay < 0, frequency)).alias("early_rows"),
        sum_or_zero(F.when(delay > max_delay_seconds, frequency)).alias("late_rows"),
        F.sum("misfiled").alias("misfiled_rows"),
    )
    ranks = {
        "median_delay": lambda n: F.ceil(n / 2),
        "p99_delay": lambda n: F.ceil(n * 99 / 100),
    }
    percentiles = order_statistics(
        delay_histogram.filter(delay.isNotNull()), keys, "delay", "copies", ranks
    )
    return counts.join(percentiles.drop("value_count"), keys, "left")


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and clock error counts, to help choose how long to wait for late data."""
    return summarise_lateness(*read_feeds(spark, data_dir))


def find_clock_faults(
    log: DataFrame,
    vibration: DataFrame,
    max_ahead_seconds: int = 5 * MINUTE,
    max_behind_seconds: int = 365 * DAY,
) -> DataFrame:
    """Count rows timestamped too far after (``ahead``) or before (``reset``) their arrival, per machine and feed.

    ``least_offset_hours`` is a lower bound on the clock offset (logger time minus true time). It assumes that the
    fastest of those rows arrived instantly, so the actual offset is greater by that row's delay.
    """
    offset = seconds_between("arrived_at", EVENT_TIME)
    return (
        union_feed_readings(log, vibration, "arrived_at")
        .withColumn(
            "fault",
            F.when(offset > max_ahead_seconds, "ahead").when(
                offset < -max_behind_seconds, "reset"
            ),
        )
        .filter(F.isnotnull("fault"))
        .groupBy(MACHINE_ID, "feed", "fault")
        .agg(
            F.count("*").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            (F.max(offset) / HOUR).alias("least_offset_hours"),
        )
    )


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loggers with incorrect clocks, whose readings are assigned to the wrong hours of the feature table."""
    return find_clock_faults(*read_feeds(spark, data_dir))


def keep_latest_readings(log: DataFrame) -> DataFrame:
    """Deduplicate readings by machine and timestamp, keeping the latest arrival.

    Ties are broken by the greatest measure values. ``copies`` is the row count before deduplication.
    """
    order_by = ["arrived_at", *(measure.column for measure in LOG_MEASURES)]
    return keep_max_per_key(
        readings(log), [MACHINE_ID, EVENT_TIME], order_by, F.count("*").alias("copies")
    )


def dedupe_log_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and re-sent rows from the log, keeping the latest correction."""
    return keep_latest_readings(read_table(spark, data_dir, "sensor_log"))


def firmware_history(log: DataFrame) -> DataFrame:
    """Return each machine's firmware validity periods, using the maximum firmware value if a timestamp has several."""
    with_firmware = readings(log).filter(F.isnotnull("firmware"))
    per_timestamp = aggregate_by_timestamp(
        with_firmware, [MACHINE_ID], EVENT_TIME, F.max("firmware").alias("firmware")
    )
    return value_runs(per_timestamp, [MACHINE_ID], EVENT_TIME, "firmware").select(
        MACHINE_ID,
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_end").alias("last_seen"),
        "firmware",
        F.col("run_length").alias("instant_count"),
    )


def firmware_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each machine's firmware history from its log metadata."""
    return firmware_history(read_table(spark, data_dir, "sensor_log"))
