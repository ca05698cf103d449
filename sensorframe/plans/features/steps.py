"""Individual steps of the feature pipeline, for tracing where a value or flag came from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.measures import LOG_MEASURES, TEMP, VIB
from sensorframe.operators.records import parse_time
from sensorframe.operators.resample import align_frames, assign_windows, resample
from sensorframe.operators.scores import with_baselines, with_z_scores
from sensorframe.plans.features.hourly import (
    build_features,
    forward_fill_means,
    mean_aggregates,
    window_means,
)
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import select_timestamped_rows
from sensorframe.sources.tables import read_feeds, read_table


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's raw timestamp string and parsed event time, which is null if the string is invalid."""
    raw_timestamps = read_table(spark, data_dir, "sensor_log").select(
        MACHINE_ID,
        F.col("timestamp").alias("timestamp_text"),
        F.col("timestamp").alias(EVENT_TIME),
    )
    return parse_time(raw_timestamps, EVENT_TIME, invalid="null")


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped vibration row to its hourly tumbling window."""
    readings = select_timestamped_rows(read_table(spark, data_dir, "vibration_feed"))
    return assign_windows(
        readings.select(MACHINE_ID, EVENT_TIME, VIB.column), EVENT_TIME
    )


def hourly_log_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature, pressure and engine speed per machine and hour. Null machine IDs form their own group."""
    readings = select_timestamped_rows(read_table(spark, data_dir, "sensor_log"))
    return resample(readings, [MACHINE_ID], EVENT_TIME, mean_aggregates(LOG_MEASURES))


def hourly_vibration_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average vibration per machine and hour. Null machine IDs form their own group."""
    readings = select_timestamped_rows(read_table(spark, data_dir, "vibration_feed"))
    return resample(readings, [MACHINE_ID], EVENT_TIME, mean_aggregates([VIB]))


def align_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the hourly means of both feeds, keeping hours present in only one feed."""
    hourly_dfs = [
        hourly_log_averages(spark, data_dir),
        hourly_vibration_average(spark, data_dir),
    ]
    return align_frames(hourly_dfs, [MACHINE_ID, WINDOW_START])


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's hourly means with nulls forward-filled."""
    return forward_fill_means(window_means(*read_feeds(spark, data_dir)))


def _filled_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill(spark, data_dir).select(MACHINE_ID, WINDOW_START, TEMP.average)


def entity_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled hourly temperatures with each machine's full-history mean."""
    return with_baselines(
        _filled_temperatures(spark, data_dir), [MACHINE_ID], [TEMP.average]
    ).drop("avg_temp_stddev")


def entity_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled hourly temperatures with each machine's full-history sample standard deviation."""
    return with_baselines(
        _filled_temperatures(spark, data_dir), [MACHINE_ID], [TEMP.average]
    ).drop("avg_temp_mean")


def abs_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled hourly temperatures with their per-machine absolute z-scores."""
    return with_z_scores(
        _filled_temperatures(spark, data_dir),
        [MACHINE_ID],
        {"z_score_temp": TEMP.average},
    )


def flag_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with scores and anomaly flags for both temperature and vibration."""
    return build_features(*read_feeds(spark, data_dir), scored=(TEMP, VIB))
