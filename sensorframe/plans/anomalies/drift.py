"""Drift and change point detection on hourly means, for sustained shifts that per-hour scoring misses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.numbers import EPSILON, snap_to_zero, z_score
from sensorframe.functions.times import hour_of_day, utc_date
from sensorframe.measures import TEMP, VIB
from sensorframe.operators.scores import with_baselines
from sensorframe.operators.series import level_segments
from sensorframe.operators.smoothing import exponential_smoothing, floored_running_sums
from sensorframe.plans.features.hourly import hourly_mean
from sensorframe.schemas import MACHINE_ID, WINDOW_START
from sensorframe.sources.tables import read_table


def compute_ewma_chart(
    log: DataFrame, alpha: float = 0.2, sigmas: float = 3.0
) -> DataFrame:
    """Compute an EWMA control chart of hourly temperature, centred on each machine's mean."""
    control_limit = sigmas * math.sqrt(alpha / (2 - alpha))
    baselines = with_baselines(hourly_mean(log, TEMP), [MACHINE_ID], [TEMP.average])
    return exponential_smoothing(
        baselines, [MACHINE_ID], WINDOW_START, TEMP.average, "smoothed_temp", alpha
    ).select(
        MACHINE_ID,
        WINDOW_START,
        TEMP.average,
        "smoothed_temp",
        F.col("avg_temp_mean").alias("centre_temp"),
        (
            z_score("smoothed_temp", "avg_temp_mean", "avg_temp_stddev") > control_limit
        ).alias("is_alarm"),
    )


def ewma_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed hourly temperatures, with alarms for small, sustained shifts."""
    return compute_ewma_chart(read_table(spark, data_dir, "sensor_log"))


def compute_cusum_drift(
    vibration: DataFrame, slack: float = 5.0, control_limit: float = 20.0
) -> DataFrame:
    """Compute a two-sided CUSUM of hourly vibration around its nominal level.

    The sums are not reset after data gaps or alarms.
    """
    value = F.col(VIB.average)
    increments = {
        "upper_sum": value - (VIB.nominal + slack),
        "lower_sum": (VIB.nominal - slack) - value,
    }
    sums = floored_running_sums(
        hourly_mean(vibration, VIB), [MACHINE_ID], WINDOW_START, increments
    )
    return sums.withColumn(
        "is_alarm", F.greatest(*increments) > control_limit + EPSILON
    )


def cusum_vibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual wear by accumulating small deviations from the nominal vibration level."""
    return compute_cusum_drift(read_table(spark, data_dir, "vibration_feed"))


def daily_trends(vibration: DataFrame, min_hours: int = 6) -> DataFrame:
    """Fit a least-squares line to each machine-day's hourly means and estimate the hours to the upper limit."""
    slope = F.regr_slope(VIB.average, "hour")
    fitted = F.col("fitted_last")
    positive_slope = F.when(F.col("slope_per_hour") > 0, F.col("slope_per_hour"))
    return (
        hourly_mean(vibration, VIB)
        .withColumn("hour", hour_of_day(WINDOW_START))
        .groupBy(MACHINE_ID, utc_date(WINDOW_START).alias("event_date"))
        .agg(
            F.count("*").alias("hour_count"),
            snap_to_zero(slope).alias("slope_per_hour"),
            (F.avg(VIB.average) + slope * (F.max("hour") - F.avg("hour"))).alias(
                "fitted_last"
            ),
        )
        .filter(F.col("hour_count") >= min_hours)
        .withColumn(
            "hours_to_limit",
            F.when(fitted >= VIB.high, 0.0).otherwise(
                (VIB.high - fitted) / positive_slope
            ),
        )
    )


def vibration_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's daily vibration trend and the projected time until it exceeds the normal range."""
    return daily_trends(read_table(spark, data_dir, "vibration_feed"))


def segment_vibration_levels(
    vibration: DataFrame, min_hours: int = 6, min_gain: float = 200.0
) -> DataFrame:
    """Split each machine's hourly vibration means into constant-level segments, returning one row per segment."""
    means = hourly_mean(vibration, VIB)
    return (
        level_segments(
            means,
            [MACHINE_ID],
            WINDOW_START,
            VIB.average,
            "segment",
            min_hours,
            min_gain,
        )
        .groupBy(MACHINE_ID, "segment")
        .agg(
            F.min(WINDOW_START).alias("first_hour"),
            F.max(WINDOW_START).alias("last_hour"),
            F.count("*").alias("hour_count"),
            F.avg(VIB.average).alias("level_hz"),
        )
        .drop("segment")
    )


def vibration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each machine's history at the change points in its vibration level."""
    return segment_vibration_levels(read_table(spark, data_dir, "vibration_feed"))
