"""Sliding-window statistics and multi-resolution rollups of vibration. Each job reads the raw feed once."""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.moments import (
    shifted_sums,
    partial_moments,
    pooled_stddev,
    pooled_mean,
)
from sensorframe.functions.times import DAY, HOUR, MINUTE, shift_time
from sensorframe.measures import VIB
from sensorframe.operators.records import union_by_name
from sensorframe.operators.resample import resample, with_window_end
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.datasets import overwrite_parquet
from sensorframe.sources.feeds import select_measure_readings
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_table


def sliding_statistics(
    vibration: DataFrame, window_seconds: int = HOUR, slide_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Compute the count, mean, maximum and sample standard deviation per machine and sliding window.

    Readings are pre-aggregated into one pane per slide, and only the panes are exploded into the overlapping windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("The window must be a multiple of the slide")
    pane_aggregates = partial_moments(VIB.column) | {
        "least": F.min(VIB.column),
        "greatest": F.max(VIB.column),
    }
    panes = resample(
        select_measure_readings(vibration, VIB),
        [MACHINE_ID],
        EVENT_TIME,
        pane_aggregates,
        slide_seconds,
    )
    window_starts = F.array(
        *(
            shift_time(WINDOW_START, -offset)
            for offset in range(0, window_seconds, slide_seconds)
        )
    )
    count = F.sum("part_count")
    shifted_sum = F.sum("distance_sum")
    shifted_sum_sq = F.sum("square_sum")
    is_constant = (count > 1) & (F.min("least") == F.max("greatest"))
    window_stats = (
        panes.withColumn(WINDOW_START, F.explode(window_starts))
        .withColumn(
            "anchor",
            F.avg("part_mean").over(Window.partitionBy(WINDOW_START, MACHINE_ID)),
        )
        .withColumns(shifted_sums("anchor"))
        .groupBy(MACHINE_ID, WINDOW_START)
        .agg(
            count.alias("value_count"),
            pooled_mean(F.first("anchor"), count, shifted_sum).alias("avg_vib"),
            F.max("greatest").alias("max_vib"),
            F.when(is_constant, 0.0)
            .otherwise(pooled_stddev(count, shifted_sum, shifted_sum_sq))
            .alias("stddev_vib"),
        )
    )
    return with_window_end(window_stats, window_seconds)


def sliding_vibration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vibration in one-hour windows sliding by 15 minutes, so bursts across hour boundaries aren't split."""
    return sliding_statistics(read_table(spark, data_dir, "vibration_feed"))


def _aggregate_by_minute(vibration: DataFrame) -> DataFrame:
    value = F.col(VIB.column)
    # Break ties at the first or last timestamp by taking the largest value.
    aggregates = {
        "value_count": F.count("*"),
        "avg_vib": F.avg(value),
        "min_vib": F.min(value),
        "max_vib": F.max(value),
        "first_vib": F.min_by(value, F.struct(EVENT_TIME, -value)),
        "last_vib": F.max_by(value, F.struct(EVENT_TIME, value)),
    }
    return resample(
        select_measure_readings(vibration, VIB),
        [MACHINE_ID],
        EVENT_TIME,
        aggregates,
        MINUTE,
    )


def _roll_up_buckets(buckets: DataFrame, bucket_seconds: int) -> DataFrame:
    aggregates = {
        "value_count": F.sum("value_count"),
        "avg_vib": F.sum(F.col("avg_vib") * F.col("value_count"))
        / F.sum("value_count"),
        "min_vib": F.min("min_vib"),
        "max_vib": F.max("max_vib"),
        "first_vib": F.min_by("first_vib", "bucket_start"),
        "last_vib": F.max_by("last_vib", "bucket_start"),
    }
    return resample(buckets, [MACHINE_ID], "bucket_start", aggregates, bucket_seconds)


def store_rollups(vibration: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``minute``, ``hour`` and ``day`` tables under `output_dir`, rolling each up into the next.

    Returns the union of the three written tables, labelled by ``resolution``.
    """

    def write_rollup(buckets: DataFrame, resolution: str) -> DataFrame:
        renamed = buckets.withColumnRenamed(WINDOW_START, "bucket_start")
        stored = overwrite_parquet(renamed, posixpath.join(output_dir, resolution))
        return stored.select(F.lit(resolution).alias("resolution"), "*")

    minute_rollup = write_rollup(_aggregate_by_minute(vibration), "minute")
    hour_rollup = write_rollup(_roll_up_buckets(minute_rollup, HOUR), "hour")
    return union_by_name(
        [
            minute_rollup,
            hour_rollup,
            write_rollup(_roll_up_buckets(hour_rollup, DAY), "day"),
        ]
    )


def multi_resolution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample vibration to minute, hour and day tables for charts and long-term storage."""
    return store_rollups(
        read_table(spark, data_dir, "vibration_feed"),
        new_scratch_path(spark, "rollups"),
    )
