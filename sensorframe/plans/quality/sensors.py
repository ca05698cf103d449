"""Plausibility checks for sensor values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.measures import Measure
from sensorframe.operators.blocks import aggregate_by_timestamp
from sensorframe.operators.records import unpivot_groups
from sensorframe.operators.runs import value_runs
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import (
    select_rows_with_machine_id,
    unpivot_measures,
    apply_per_feed,
    readings,
)
from sensorframe.sources.tables import read_feeds

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def count_by_band(log: DataFrame, vibration: DataFrame) -> DataFrame:
    """Count missing, normal, spike and other out-of-range values per machine, date partition and measure."""
    keys = [MACHINE_ID, "folder_date"]

    def count_feed_bands(df: DataFrame, _, measures: Sequence[Measure]) -> DataFrame:
        band_counts = {
            measure.name: F.struct(
                F.count_if(F.isnull(measure.column)).alias("missing_count"),
                F.count_if(
                    F.col(measure.column).between(measure.low, measure.high)
                ).alias("normal_count"),
                F.count_if(F.col(measure.column) >= measure.spike_level).alias(
                    "spike_count"
                ),
            )
            for measure in measures
        }
        wide_df = (
            select_rows_with_machine_id(df)
            .groupBy(keys)
            .agg(F.count("*").alias("row_count"), *named(band_counts))
        )
        return unpivot_groups(
            wide_df,
            [*keys, "row_count"],
            "measure",
            {name: {"bands": name} for name in band_counts},
        )

    off_band_count = (
        F.col("row_count")
        - F.col("missing_count")
        - F.col("normal_count")
        - F.col("spike_count")
    )
    counts = apply_per_feed(log, vibration, count_feed_bands).select(
        *keys, "measure", "row_count", "bands.*"
    )
    return counts.withColumn("off_band_count", off_band_count)


def sensor_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality counts for each sensor."""
    return count_by_band(*read_feeds(spark, data_dir))


def find_stuck_runs(
    log: DataFrame, vibration: DataFrame, min_run_length: int = 10
) -> DataFrame:
    """Find runs of consecutive timestamps at which a sensor's maximum value was exactly the same."""

    def find_feed_runs(df: DataFrame, _, measures: Sequence[Measure]) -> DataFrame:
        max_values = {measure.column: F.max(measure.column) for measure in measures}
        wide_df = aggregate_by_timestamp(
            readings(df), [MACHINE_ID], EVENT_TIME, *named(max_values)
        )
        long_df = unpivot_measures(
            wide_df, [MACHINE_ID, EVENT_TIME], measures
        ).withColumnRenamed("value", "stuck_value")
        return value_runs(
            long_df, [MACHINE_ID, "measure"], EVENT_TIME, "stuck_value", min_run_length
        )

    return apply_per_feed(log, vibration, find_feed_runs).select(
        MACHINE_ID,
        "measure",
        "run_start",
        "run_end",
        F.col("run_length").alias("instant_count"),
        "stuck_value",
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors stuck at a constant value, which checks on means and z-scores would miss."""
    return find_stuck_runs(*read_feeds(spark, data_dir))


def sketch_quantiles(
    log: DataFrame, vibration: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the value count and approximate `QUANTILES` per machine and measure, using mergeable sketches."""

    def profile_feed(df: DataFrame, _, measures: Sequence[Measure]) -> DataFrame:
        aggregations = {
            measure.name: F.struct(
                F.count(measure.column).alias("value_count"),
                F.percentile_approx(
                    measure.column, list(QUANTILES.values()), accuracy
                ).alias("quantiles"),
            )
            for measure in measures
        }
        wide_df = (
            select_rows_with_machine_id(df)
            .groupBy(MACHINE_ID)
            .agg(*named(aggregations))
        )
        return unpivot_groups(
            wide_df,
            [MACHINE_ID],
            "measure",
            {name: {"profile": name} for name in aggregations},
        )

    quantiles = [
        F.col("profile.quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    profiles = apply_per_feed(log, vibration, profile_feed).select(
        MACHINE_ID, "measure", "profile.value_count", *quantiles
    )
    return profiles.filter(F.col("value_count") > 0)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of each sensor's raw values."""
    return sketch_quantiles(*read_feeds(spark, data_dir))
