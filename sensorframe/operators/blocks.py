"""Time-block partitioning, which mitigates data skew by spreading each key's series over many tasks.

A window function over a machine's raw readings would run in a single task, and one machine may send a third of all
rows. Operators that need ordered readings therefore partition by key and block. Data needed across block boundaries
is either replicated into the block or propagated through a summary table with one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName
from sensorframe.functions.times import HOUR, shift_time, time_bucket_index

BLOCK = "_block"
BLOCK_SECONDS = HOUR


def assign_blocks(
    df: DataFrame,
    time_col: str,
    seconds: int = BLOCK_SECONDS,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Add each row's block index.

    Rows up to `look_back` seconds before a block or `look_ahead` seconds after it are also replicated into that block.
    """
    if not look_back and not look_ahead:
        return df.withColumn(BLOCK, time_bucket_index(time_col, seconds))
    return explode_blocks(
        df, shift_time(time_col, -look_ahead), shift_time(time_col, look_back), seconds
    )


def explode_blocks(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Explode each row into one row per block overlapping ``[start, end]``, adding the block index."""
    return df.withColumn(
        BLOCK,
        F.explode(
            F.sequence(
                time_bucket_index(start, seconds), time_bucket_index(end, seconds)
            )
        ),
    )


def aggregate_by_timestamp(
    df: DataFrame, keys: Sequence[str], time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and timestamp, partitioned by block and key.

    Most groups have a single row, so map-side aggregation would save little and spill heavily. Repartitioning by block
    first also lets a downstream window over the same blocks run without a second shuffle.
    """
    partitioned = df.repartition(time_bucket_index(time_col, BLOCK_SECONDS), *keys)
    return (
        assign_blocks(partitioned, time_col)
        .groupBy(BLOCK, *keys, time_col)
        .agg(*aggregates)
        .drop(BLOCK)
    )


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add the timestamp of the next row with the same key, regardless of the gap, or null for the key's last row.

    Keys and timestamps must be non-null.
    """
    blocked = assign_blocks(df, time_col, block_seconds)
    next_block_times = (
        blocked.groupBy(*keys, BLOCK)
        .agg(F.min(time_col).alias(output_col))
        .withColumn(
            output_col,
            F.lead(output_col).over(Window.partitionBy(*keys).orderBy(BLOCK)),
        )
    )
    next_in_block = F.lead(time_col).over(
        Window.partitionBy(*keys, BLOCK).orderBy(time_col)
    )
    joined = blocked.join(next_block_times, [*keys, BLOCK], "left")
    return joined.withColumn(
        output_col, F.coalesce(next_in_block, F.col(output_col))
    ).drop(BLOCK)
