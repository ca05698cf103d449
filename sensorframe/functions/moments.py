"""Numerically stable standard deviations computed from partial aggregates.

Raw sums of squares suffer from catastrophic cancellation: a constant series would get a standard deviation of about
1e-6. Instead, each partial aggregate is computed stably and then merged using deviations from a shift, a value
representative of the full dataset.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, as_column


def partial_moments(value: ColumnOrName) -> dict[str, Column]:
    """Return the partial aggregate expressions: count, mean and population variance."""
    return {
        "part_count": F.count(value),
        "part_mean": F.avg(value),
        "part_variance": F.var_pop(value),
    }


def shifted_sums(shift: ColumnOrName) -> dict[str, Column]:
    """Compute the sums of deviations and squared deviations from `shift`, using the `partial_moments` columns."""
    count = F.col("part_count")
    delta = F.col("part_mean") - as_column(shift)
    return {
        "distance_sum": count * delta,
        "square_sum": count * (F.col("part_variance") + delta * delta),
    }


def pooled_mean(
    shift: ColumnOrName, count: ColumnOrName, shifted_sum: ColumnOrName
) -> Column:
    """Compute the mean from shifted sums, or null if the count is 0."""
    return as_column(shift) + F.try_divide(shifted_sum, count)


def pooled_stddev(
    count: ColumnOrName, shifted_sum: ColumnOrName, shifted_sum_sq: ColumnOrName
) -> Column:
    """Compute the sample standard deviation from shifted sums, or null for fewer than two values."""
    count = as_column(count)
    shifted_sum = as_column(shifted_sum)
    centered_sum_sq = as_column(shifted_sum_sq) - F.try_divide(
        shifted_sum * shifted_sum, count
    )
    return F.sqrt(
        F.greatest(centered_sum_sq, F.lit(0.0)) / F.when(count > 1, count - 1)
    )
