"""Time series operators that Spark SQL can't express efficiently, implemented with NumPy on Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sensorframe.functions.numbers import EPSILON
from sensorframe.functions.times import MICROS_PER_SECOND, time_bucket_index
from sensorframe.operators.blocks import BLOCK, BLOCK_SECONDS, assign_blocks
from sensorframe.operators.groups import map_groups, repeat_per_row


def rolling_median(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    radius_seconds: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return each row's keys, timestamp and value, with the key's centered rolling median.

    The window extends `radius_seconds` in each direction, bounds included. A SQL window frame would re-sort its values
    for every row, whereas this implementation keeps them sorted as the window slides.
    """
    radius = radius_seconds * MICROS_PER_SECOND
    stride = block_seconds * MICROS_PER_SECOND + 4 * radius

    def add_medians(table: pa.Table, starts: np.ndarray) -> pa.Table:
        # Offset the blocks along one axis so that no window spans two of them and one pass handles them all.
        micros = table[time_col].cast(pa.int64()).to_numpy()
        axis = micros + repeat_per_row(
            np.arange(len(starts)) * stride - micros[starts], starts, len(table)
        )
        indexer = _PrecomputedWindowIndexer(
            start=axis.searchsorted(axis - radius),
            end=axis.searchsorted(axis + radius, "right"),
        )
        return table.append_column(
            output_col,
            pa.array(
                table[value_col].to_pandas().rolling(indexer, min_periods=1).median()
            ),
        )

    blocks_df = assign_blocks(
        df.select(*keys, time_col, value_col),
        time_col,
        block_seconds,
        radius_seconds,
        radius_seconds,
    )
    schema = StructType([*blocks_df.schema, StructField(output_col, DoubleType())])
    smoothed = map_groups(blocks_df, [BLOCK, *keys], time_col, add_medians, schema)
    return smoothed.where(
        time_bucket_index(time_col, block_seconds) == F.col(BLOCK)
    ).drop(BLOCK)


def level_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    min_length: int,
    min_gain: float,
) -> DataFrame:
    """Split a resampled series at level shifts, returning each row's keys, timestamp, value and segment ID.

    Change points are found by binary segmentation: a segment is split at the point that most reduces the sum of squared
    deviations, provided the gain exceeds `min_gain` and both sides have at least `min_length` rows.
    """

    def add_segment_ids(table: pa.Table, starts: np.ndarray) -> pa.Table:
        segment_ids = [
            _compute_segment_ids(values, min_length, min_gain)
            for values in np.split(table[value_col].to_numpy(), starts[1:])
        ]
        return table.append_column(output_col, pa.array(np.concatenate(segment_ids)))

    series = df.select(*keys, time_col, value_col)
    return map_groups(
        series,
        keys,
        time_col,
        add_segment_ids,
        StructType([*series.schema, StructField(output_col, LongType())]),
    )


class _PrecomputedWindowIndexer(pd.api.indexers.BaseIndexer):
    """Rolling window indexer with precomputed row bounds."""

    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.start, self.end


def _compute_segment_ids(
    values: np.ndarray, min_length: int, min_gain: float
) -> np.ndarray:
    change_point_flags = np.zeros(len(values), dtype=np.int64)
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        if size < 2 * min_length:
            continue
        left_sizes = np.arange(min_length, size - min_length + 1)
        left_sums = np.cumsum(values[start:end] - values[start:end].mean())[
            left_sizes - 1
        ]
        gains = left_sums**2 * size / (left_sizes * (size - left_sizes))
        if gains.max() > min_gain:
            split_index = start + left_sizes[np.argmax(gains >= gains.max() - EPSILON)]
            change_point_flags[split_index] = 1
            pending += [(start, split_index), (split_index, end)]
    return change_point_flags.cumsum()
