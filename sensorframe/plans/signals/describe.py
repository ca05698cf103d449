"""Descriptive signal statistics: condition indicators, dominant frequencies, distribution shifts and correlations."""

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.numbers import EPSILON
from sensorframe.functions.times import HOUR, hours_between, time_bucket_index, utc_date
from sensorframe.measures import MEASURES, VIB
from sensorframe.operators.blocks import BLOCK, assign_blocks
from sensorframe.operators.ranks import running_totals
from sensorframe.operators.records import unpivot_groups
from sensorframe.operators.resample import assign_windows, resample
from sensorframe.plans.features.hourly import AVERAGE_COLUMNS, window_means
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import average_per_timestamp, select_measure_readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds, read_table


def condition_indicators(vibration: DataFrame) -> DataFrame:
    """Compute RMS, peak, peak-to-peak range, crest factor and Pearson (non-excess) kurtosis per machine and hour."""
    value = F.col(VIB.column)
    rms = F.sqrt(F.avg(value * value))
    peak = F.max(F.abs(value))
    peak_to_peak = F.max(value) - F.min(value)
    indicators = {
        "value_count": F.count("*"),
        "rms": rms,
        "peak": peak,
        "peak_to_peak": peak_to_peak,
        "crest_factor": F.try_divide(peak, rms),
        "kurtosis": F.when(peak_to_peak > 0, F.kurtosis(value) + 3),
    }
    return resample(
        select_measure_readings(vibration, VIB), [MACHINE_ID], EVENT_TIME, indicators
    )


def vibration_condition_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly vibration indicators for condition monitoring."""
    return condition_indicators(read_table(spark, data_dir, "vibration_feed"))


def dominant_cycles(
    vibration: DataFrame, max_cycles: int = 30, min_samples: int = 30
) -> DataFrame:
    """Find the integer frequency, in cycles per hour, with the largest Fourier amplitude per machine and hour.

    The Fourier sums use the actual timestamps, so no gap filling is needed. Sparse or constant hours are omitted.
    """
    value, count = F.col(VIB.column), F.count("*")
    means = assign_blocks(
        average_per_timestamp(select_measure_readings(vibration, VIB), [VIB]),
        EVENT_TIME,
        HOUR,
    )
    samples = assign_windows(means, EVENT_TIME).withColumns(
        {
            "swing": value - F.avg(value).over(Window.partitionBy(BLOCK, MACHINE_ID)),
            "angle": 2 * math.pi * hours_between(WINDOW_START, EVENT_TIME),
        }
    )

    def fourier_amplitude(cycles: int) -> Column:
        angle = F.col("angle") * cycles
        return (
            F.hypot(
                F.sum(F.col("swing") * F.cos(angle)),
                F.sum(F.col("swing") * F.sin(angle)),
            )
            * 2
            / count
        )

    spectra = samples.groupBy(BLOCK, MACHINE_ID, WINDOW_START).agg(
        count.alias("instant_count"),
        (F.max(value) - F.min(value)).alias("spread"),
        F.array(*map(fourier_amplitude, range(1, max_cycles + 1))).alias("spectrum"),
    )
    is_dominant = F.transform("spectrum", lambda x: x >= F.col("amplitude") - EPSILON)
    return (
        spectra.filter(
            (F.col("instant_count") >= min_samples) & (F.col("spread") > EPSILON)
        )
        .withColumn("amplitude", F.array_max("spectrum"))
        .withColumn("cycles_per_hour", F.array_position(is_dominant, True).cast("int"))
        .select(
            MACHINE_ID, WINDOW_START, "instant_count", "cycles_per_hour", "amplitude"
        )
    )


def vibration_dominant_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant frequency of irregularly sampled vibration per machine and hour."""
    return dominant_cycles(read_table(spark, data_dir, "vibration_feed"))


def distribution_shifts(vibration: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance between each day and the previous day, per machine."""
    keys = [MACHINE_ID, "event_date"]
    counts = (
        select_measure_readings(vibration, VIB)
        .groupBy(MACHINE_ID, utc_date(EVENT_TIME).alias("date"), VIB.column)
        .count()
    )
    zero = F.lit(0).cast("long")
    columns_by_role = {
        "today": {"event_date": "date", "current": "count", "previous": zero},
        "yesterday": {
            "event_date": F.date_add("date", 1),
            "current": zero,
            "previous": "count",
        },
    }
    cdf_steps = unpivot_groups(
        materialize(counts), [MACHINE_ID, VIB.column], "role", columns_by_role
    ).drop("role")

    def empirical_cdf(day: str) -> Column:
        return F.try_divide(f"{day}_so_far", f"{day}_total")

    return (
        running_totals(cdf_steps, keys, [VIB.column], ["current", "previous"])
        .filter((F.col("current_total") > 0) & (F.col("previous_total") > 0))
        .groupBy(keys)
        .agg(
            F.max("current_total").alias("value_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(empirical_cdf("current") - empirical_cdf("previous"))).alias(
                "ks_distance"
            ),
        )
    )


def vibration_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each machine's vibration distribution, which the mean alone can miss."""
    return distribution_shifts(read_table(spark, data_dir, "vibration_feed"))


def lagged_correlations(
    log: DataFrame, vibration: DataFrame, max_lag_hours: int = 3, min_pairs: int = 6
) -> DataFrame:
    """Compute pairwise Pearson correlations of hourly measure means per machine, at lags from 0 to `max_lag_hours`."""
    machine_window = Window.partitionBy(MACHINE_ID).orderBy("hour")
    lookahead_means = F.collect_list(F.struct("hour", *AVERAGE_COLUMNS)).over(
        machine_window.rangeBetween(0, max_lag_hours)
    )
    measure_pairs = [
        F.struct(
            F.lit(leading.name).alias("lead_measure"),
            F.lit(lagging.name).alias("follow_measure"),
            F.col(leading.average).alias("lead"),
            F.col("later")[lagging.average].alias("follow"),
        )
        for leading, lagging in itertools.permutations(MEASURES, 2)
    ]
    pairs = (
        window_means(log, vibration)
        .withColumn("hour", time_bucket_index(WINDOW_START, HOUR))
        .withColumn("later", lookahead_means)
        .withColumn("later", F.explode("later"))
        .withColumn("lag_hours", (F.col("later.hour") - F.col("hour")).cast("int"))
        .select(MACHINE_ID, "lag_hours", F.inline(F.array(*measure_pairs)))
        .filter(F.isnotnull("lead") & F.isnotnull("follow"))
    )
    leading_stddev = F.stddev_samp("lead")
    lagging_stddev = F.stddev_samp("follow")
    denominator = F.when(
        F.least(leading_stddev, lagging_stddev) >= EPSILON,
        leading_stddev * lagging_stddev,
    )
    return (
        pairs.groupBy(MACHINE_ID, "lead_measure", "follow_measure", "lag_hours")
        .agg(
            F.count("*").alias("pair_count"),
            (F.covar_samp("lead", "follow") / denominator).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def lagged_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures are correlated on each machine, and which lead others by a few hours."""
    return lagged_correlations(*read_feeds(spark, data_dir))
