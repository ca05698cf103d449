"""Recursive filters over resampled series, in closed forms that window functions can evaluate."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.numbers import snap_to_zero

_MAX_SCALE = 1e50


def exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    alpha: float,
) -> DataFrame:
    """Add the EWMA ``s = alpha * value + (1 - alpha) * previous s``, initialized to each key's first value.

    Dividing each term by its cumulative decay turns the recurrence into a running sum. The scaling would overflow on
    a long series, so it resets for each chunk of rows, and the sums of earlier chunks are carried forward.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    chunk_size = max(1, int(math.log(_MAX_SCALE) / -math.log(decay)))
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(time_col)
    row_index = F.col("_row")
    running_sum = F.col("_running")
    scale = F.pow(F.lit(decay), row_index % chunk_size)
    term = F.col(value_col) * F.when(row_index == 0, 1.0).otherwise(alpha) / scale
    previous_chunk_sums = F.collect_list(
        F.when(row_index % chunk_size == chunk_size - 1, running_sum)
    ).over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    carryover = F.aggregate(
        "_earlier",
        F.lit(0.0),
        lambda acc, chunk_sum: (acc + chunk_sum) * decay**chunk_size,
    )
    return (
        df.withColumn("_row", F.row_number().over(key_window) - 1)
        .withColumn("_stretch", F.floor(row_index / chunk_size))
        .withColumn("_running", F.sum(term).over(chunk_window))
        .withColumn("_earlier", previous_chunk_sums)
        .select(*df.columns, ((carryover + running_sum) * scale).alias(output_col))
    )


def floored_running_sums(
    df: DataFrame, keys: Sequence[str], time_col: str, deltas: Mapping[str, Column]
) -> DataFrame:
    """Add a one-sided CUSUM, ``s = max(0, previous s + delta)``, starting at 0, for each named delta.

    This equals the plain running sum minus its running minimum, including the initial 0.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {name: F.sum(delta).over(window) for name, delta in deltas.items()}
        )
        .withColumns(
            {
                name: F.col(name) - F.least(F.min(name).over(window), F.lit(0.0))
                for name in deltas
            }
        )
        .withColumns({name: snap_to_zero(name) for name in deltas})
    )
