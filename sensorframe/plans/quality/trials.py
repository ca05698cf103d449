"""Experiments that evaluate gap filling and z-score anomaly detection on a fleet's own data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.numbers import (
    ANOMALY_THRESHOLD,
    interpolate,
    snap_to_zero,
    z_score,
)
from sensorframe.functions.times import hours_between, midnight, time_bucket_index
from sensorframe.measures import SAMPLING_SECONDS, TEMP, VIB, VIBRATION
from sensorframe.operators.faults import with_faults
from sensorframe.operators.grid import expand_to_grid
from sensorframe.operators.lookup import with_group_aggregates
from sensorframe.operators.records import union_by_name, unpivot_groups
from sensorframe.plans.features.hourly import hourly_mean
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import select_measure_readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_table


def time_grid(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 3, 2),
    end_date: dt.date = dt.date(2026, 3, 2),
) -> DataFrame:
    """Return the expected reading timestamps for each registered machine, at the sampling rates of both feeds."""
    machines = read_table(spark, data_dir, "equipment").select(MACHINE_ID)
    start = midnight(start_date)
    end = midnight(end_date + dt.timedelta(days=1))
    return union_by_name(
        expand_to_grid(
            machines.withColumn("step_seconds", F.lit(step)), start, end, step
        )
        for step in SAMPLING_SECONDS.values()
    )


def _max_vibration_per_timestamp(vibration: DataFrame) -> DataFrame:
    return (
        select_measure_readings(vibration, VIB)
        .groupBy(MACHINE_ID, EVENT_TIME)
        .agg(F.max(VIB.column).alias("base_hz"))
    )


def inject_faults(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return vibration per machine and timestamp, alongside a copy with reproducible dropouts, spikes and jitter."""
    baseline = _max_vibration_per_timestamp(
        read_table(spark, data_dir, "vibration_feed")
    )
    return with_faults(
        baseline,
        "base_hz",
        "faulty_hz",
        [MACHINE_ID, EVENT_TIME],
        jitter=VIB.tolerance,
        seed=seed,
    )


def count_detected_spikes(
    vibration: DataFrame,
    spike_percents: Sequence[int] = (120, 150, 200),
    spike_interval_slots: int = 47,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Count the z-score rule's true and false positives on injected spikes, per machine and spike size.

    Only in-range readings are used. Those in one of every `spike_interval_slots` sampling slots are scaled to each
    percentage in `spike_percents`. All spike sizes share the same two passes over the data.
    """
    is_injected = F.col("is_planted")
    valid_readings = materialize(
        _max_vibration_per_timestamp(vibration)
        .filter(F.col("base_hz").between(VIB.low, VIB.high))
        .withColumn(
            "is_planted",
            time_bucket_index(EVENT_TIME, SAMPLING_SECONDS[VIBRATION])
            % spike_interval_slots
            == 0,
        )
        .drop(EVENT_TIME)
    )

    def inject_spikes(percent: int) -> Column:
        return F.when(is_injected, F.col("base_hz") * percent / 100).otherwise(
            F.col("base_hz")
        )

    def count_detections(percent: int) -> Column:
        is_flagged = (
            z_score(inject_spikes(percent), f"mean_{percent}", f"deviation_{percent}")
            > threshold
        )
        return F.struct(
            F.count_if(is_flagged & is_injected).alias("caught"),
            F.count_if(is_flagged & ~is_injected).alias("false_alarms"),
        )

    means = {
        f"mean_{percent}": F.avg(inject_spikes(percent)) for percent in spike_percents
    }
    stddevs = {
        f"deviation_{percent}": F.stddev_samp(inject_spikes(percent))
        for percent in spike_percents
    }
    counts = {"value_count": F.count("*"), "planted": F.count_if(is_injected)}
    outcomes = {
        f"outcome_{percent}": count_detections(percent) for percent in spike_percents
    }
    wide_df = (
        with_group_aggregates(valid_readings, [MACHINE_ID], means | stddevs)
        .groupBy(MACHINE_ID)
        .agg(*named(counts | outcomes))
    )
    columns_by_percent = {
        percent: {"outcome": f"outcome_{percent}"} for percent in spike_percents
    }
    trials = unpivot_groups(
        wide_df, [MACHINE_ID, *counts], "spike_percent", columns_by_percent
    )
    return trials.select(MACHINE_ID, "spike_percent", *counts, "outcome.*")


def spike_detection_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many injected vibration spikes the z-score rule detects, per machine and spike size."""
    return count_detected_spikes(read_table(spark, data_dir, "vibration_feed"))


def backtest_filling(log: DataFrame, max_hours: int = 6) -> DataFrame:
    """Compute the leave-one-out mean absolute error of forward fill and linear interpolation per machine.

    An observed hour is tested if it has observed neighbours at most `max_hours` away on both sides.
    """
    machine_window = Window.partitionBy(MACHINE_ID).orderBy(WINDOW_START)
    neighbours = hourly_mean(log, TEMP).withColumns(
        {
            "earlier": F.lag(TEMP.average).over(machine_window),
            "later": F.lead(TEMP.average).over(machine_window),
            "since": hours_between(
                F.lag(WINDOW_START).over(machine_window), WINDOW_START
            ),
            "until": hours_between(
                WINDOW_START, F.lead(WINDOW_START).over(machine_window)
            ),
        }
    )
    gap_before = F.col("since")
    gap_after = F.col("until")

    def mean_absolute_error(estimate: Column) -> Column:
        return snap_to_zero(F.avg(F.abs(estimate - F.col(TEMP.average))))

    return (
        neighbours.filter((gap_before <= max_hours) & (gap_after <= max_hours))
        .groupBy(MACHINE_ID)
        .agg(
            F.count("*").alias("test_hours"),
            mean_absolute_error(F.col("earlier")).alias("carry_error"),
            mean_absolute_error(
                interpolate("earlier", "later", gap_before / (gap_before + gap_after))
            ).alias("linear_error"),
        )
    )


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of forward fill and linear interpolation on observed hourly temperatures."""
    return backtest_filling(read_table(spark, data_dir, "sensor_log"))
