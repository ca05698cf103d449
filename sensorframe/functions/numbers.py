"""Numeric helpers for sensor values that handle NaN, infinities and constant series."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, as_column

# Magnitudes below this are floating-point noise: the means of a constant sensor differ by about 1e-14.
EPSILON = 1e-9

# Values more than this many standard deviations from the mean are anomalies.
ANOMALY_THRESHOLD = 2.0


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null. A single NaN would otherwise propagate to every mean that includes it."""
    return F.when(is_finite(value), as_column(value))


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values whose magnitude is below `EPSILON` with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(as_column(value))


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the absolute z-score, or null if the standard deviation is null or below `EPSILON`."""
    stddev = as_column(stddev)
    return F.abs(as_column(value) - as_column(mean)) / F.when(stddev >= EPSILON, stddev)


def interpolate(start: ColumnOrName, end: ColumnOrName, fraction: Column) -> Column:
    """Linearly interpolate between `start` and `end` at the given fraction."""
    return as_column(start) + (as_column(end) - as_column(start)) * fraction


def hashed_uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic uniform sample from [0, 1) by hashing the seed, the salt and the row's keys.

    Unlike `rand`, the result is stable across task retries and changes in partitioning.
    """
    hash_value = F.xxhash64(F.lit(f"{seed}/{salt}"), *keys)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
