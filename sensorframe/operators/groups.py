"""Batched grouped-map operations for groups whose size is bounded by the time range or has been checked."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A task processes a group of this many narrow rows in about a second, using tens of megabytes.
TASK_ROWS = 1_000_000


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .agg(F.max("_rows"))
        .first()[0]
        or 0
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(table, group_starts)`` to the groups with non-null keys, each sorted by `order_col`.

    ``group_starts`` holds the index of each group's first row. Each call receives many complete groups, which avoids
    the overhead of one Python call per key in `applyInArrow`.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_batches, batch])
            group_starts = _group_starts(table, keys)
            buffered_batches = table.slice(group_starts[-1]).to_batches()
            if len(group_starts) > 1:
                yield from func(
                    table.slice(0, group_starts[-1]), group_starts[:-1]
                ).to_batches()
        if buffered_batches:
            yield from func(
                pa.Table.from_batches(buffered_batches), np.array([0])
            ).to_batches()

    keyed_df = df.dropna(subset=list(keys))
    return (
        keyed_df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .mapInArrow(process_batches, schema)
    )


def repeat_per_row(
    group_values: np.ndarray, group_starts: np.ndarray, row_count: int
) -> np.ndarray:
    """Repeat each group's value once for every row in that group."""
    return np.repeat(group_values, np.diff(group_starts, append=row_count))


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.logical_or.reduce(
        [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])
