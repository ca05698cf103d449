"""Jobs that fill dropouts and missing hours and remove spikes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import null_count
from sensorframe.functions.times import HOUR, MINUTE, hours_between, midnight
from sensorframe.measures import LOG_MEASURES, MEASURES, TEMP, VIB
from sensorframe.operators.fill import (
    forward_fill,
    forward_fill_in_blocks,
    interpolate_gaps,
)
from sensorframe.operators.grid import expand_to_grid
from sensorframe.operators.records import unpivot_groups
from sensorframe.operators.series import rolling_median
from sensorframe.plans.features.hourly import window_means
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import (
    average_per_timestamp,
    readings,
    select_measure_readings,
)
from sensorframe.sources.tables import read_feeds, read_table


def forward_fill_log(log: DataFrame) -> DataFrame:
    """Forward-fill each machine's per-timestamp readings; ``filled_count`` is the number of values filled per row."""
    columns = [measure.column for measure in LOG_MEASURES]
    samples = average_per_timestamp(log, LOG_MEASURES).withColumn(
        "filled_count", null_count(columns)
    )
    filled = forward_fill_in_blocks(samples, [MACHINE_ID], EVENT_TIME, columns)
    return filled.withColumn(
        "filled_count", F.col("filled_count") - null_count(columns)
    )


def forward_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-resolution sensor log, with dropouts forward-filled from each machine's last valid values."""
    return forward_fill_log(read_table(spark, data_dir, "sensor_log"))


def build_dense_hourly_grid(
    log: DataFrame,
    vibration: DataFrame,
    equipment: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    max_age_hours: int = 6,
) -> DataFrame:
    """Return mean temperature and vibration for every registered machine and hour, forward-filled up to `max_age_hours`."""
    start = midnight(start_date)
    end = midnight(end_date + dt.timedelta(days=1))
    lookback_start = start - dt.timedelta(hours=max_age_hours)
    in_range = (F.col(EVENT_TIME) >= lookback_start) & (F.col(EVENT_TIME) < end)
    means = window_means(
        readings(log).filter(in_range), readings(vibration).filter(in_range)
    )
    grid = expand_to_grid(
        equipment.select(MACHINE_ID), lookback_start, end, HOUR
    ).withColumnRenamed("tick_time", WINDOW_START)

    measures = (TEMP, VIB)
    measured_at = {
        f"{m.name}_hour": F.when(F.isnotnull(m.average), F.col(WINDOW_START))
        for m in measures
    }
    hourly_df = grid.join(means, [MACHINE_ID, WINDOW_START], "left").withColumns(
        measured_at
    )
    filled = forward_fill(
        hourly_df,
        [MACHINE_ID],
        WINDOW_START,
        [*measured_at, *(m.average for m in measures)],
    )
    columns = []
    for measure in measures:
        age = hours_between(f"{measure.name}_hour", WINDOW_START).cast("int")
        columns.append(
            F.when(age <= max_age_hours, F.col(measure.average)).alias(measure.average)
        )
        columns.append(
            F.when(age <= max_age_hours, age).alias(f"{measure.name}_age_hours")
        )
    return filled.filter(F.col(WINDOW_START) >= start).select(
        MACHINE_ID, WINDOW_START, *columns
    )


def dense_hourly_features(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 2, 25),
    end_date: dt.date = dt.date(2026, 3, 3),
) -> DataFrame:
    """Return one row per registered machine and hour, forward-filling values for at most six hours."""
    return build_dense_hourly_grid(
        *read_feeds(spark, data_dir),
        read_table(spark, data_dir, "equipment"),
        start_date,
        end_date,
    )


def interpolate_hourly_means(
    log: DataFrame, vibration: DataFrame, max_hours: int = 6
) -> DataFrame:
    """Return each measure's hourly means, linearly interpolating between those at most `max_hours` apart."""
    columns = {measure.name: {"avg_value": measure.average} for measure in MEASURES}
    means = unpivot_groups(
        window_means(log, vibration), [MACHINE_ID, WINDOW_START], "measure", columns
    )
    return interpolate_gaps(
        means, [MACHINE_ID, "measure"], WINDOW_START, "avg_value", max_hours
    )


def interpolate_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series with short gaps interpolated instead of forward-filled."""
    return interpolate_hourly_means(*read_feeds(spark, data_dir))


def despike(log: DataFrame, radius_seconds: int = 15 * MINUTE) -> DataFrame:
    """Replace each timestamp's maximum temperature with the rolling median if it deviates from it by more than 50%."""
    samples = (
        select_measure_readings(log, TEMP)
        .groupBy(MACHINE_ID, EVENT_TIME)
        .agg(F.max(TEMP.column).alias(TEMP.column))
    )
    value = F.col(TEMP.column)
    median = F.col("local_median")
    return (
        rolling_median(
            samples,
            [MACHINE_ID],
            EVENT_TIME,
            TEMP.column,
            "local_median",
            radius_seconds,
        )
        .withColumn("is_spike", F.abs(value - median) > F.abs(median) / 2)
        .withColumn("clean_temp", F.when(F.col("is_spike"), median).otherwise(value))
    )


def despike_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace isolated temperature spikes with the rolling median, which preserves real warming trends."""
    return despike(read_table(spark, data_dir, "sensor_log"))
