"""Sigma clipping for outlier-robust estimates of the mean and standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.moments import pooled_stddev, pooled_mean
from sensorframe.functions.numbers import snap_to_zero
from sensorframe.operators.iterate import iterate_per_key
from sensorframe.operators.lookup import with_group_aggregates
from sensorframe.sources.scratch import materialize


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Compute each key's mean and sample standard deviation after iteratively dropping outliers.

    An outlier is more than `sigmas` standard deviations from the mean. The result has ``value_count``, ``kept_count``,
    ``round_count`` (the number of passes that dropped values), ``baseline_mean`` and ``baseline_stddev``. Keys and
    values must be non-null.

    Each pass aggregates over value counts, since sensor values have low cardinality regardless of the sampling rate.
    A key's retained values always form a contiguous range, so the iteration state only needs that range's bounds.
    """
    value_counts = materialize(
        df.groupBy(*keys, F.col(column).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    value, weight = F.col("value"), F.col("copies")
    mean = F.col("baseline_mean")
    stddev = F.col("baseline_stddev")

    def compute_stats(inliers: DataFrame) -> DataFrame:
        delta = value - mean
        count = F.sum(weight)
        sum_deltas = F.sum(weight * delta)
        sum_squares = F.sum(weight * delta * delta)
        is_constant = (count > 1) & (F.count("*") == 1)
        sample_stddev = F.when(is_constant, 0.0).otherwise(
            pooled_stddev(count, sum_deltas, sum_squares)
        )
        return inliers.groupBy(*keys).agg(
            F.first("value_count").alias("value_count"),
            count.alias("kept_count"),
            F.first("round_count").alias("round_count"),
            pooled_mean(F.first(mean), count, sum_deltas).alias("baseline_mean"),
            snap_to_zero(sample_stddev).alias("baseline_stddev"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )

    def clip_outliers(df: DataFrame) -> DataFrame:
        is_inlier = value.between(F.col("least"), F.col("greatest")) & (
            F.abs(value - mean) <= sigmas * stddev
        )
        return compute_stats(
            df.filter(is_inlier).withColumn("round_count", F.col("round_count") + 1)
        )

    aggregates = {
        "value_count": F.sum(weight),
        "baseline_mean": F.sum(weight * value) / F.sum(weight),
    }
    unclipped = compute_stats(
        with_group_aggregates(value_counts, keys, aggregates).withColumn(
            "round_count", F.lit(0)
        )
    )
    max_deviation = F.greatest(F.col("greatest") - mean, mean - F.col("least"))
    should_stop = (
        (F.zeroifnull(stddev) == 0)
        | (max_deviation <= sigmas * stddev)
        | (F.col("round_count") == max_passes)
    )
    baselines = iterate_per_key(
        value_counts, unclipped, keys, clip_outliers, should_stop, max_passes
    )
    return baselines.select(
        *keys,
        "value_count",
        "kept_count",
        "round_count",
        "baseline_mean",
        "baseline_stddev"
    )
