"""As-of and band joins. Both partition by join key and time block, and require non-null keys and timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.times import seconds_between
from sensorframe.operators.blocks import BLOCK, BLOCK_SECONDS, assign_blocks
from sensorframe.operators.records import union_by_name


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Right columns are null if there is no match within the tolerance. The right side must have one row per key and
    timestamp.

    The sides are unioned in time order and the right rows are forward-filled, so no candidate pairs are generated.
    A left side already partitioned by block and key, as returned by `aggregate_by_timestamp`, isn't shuffled again.
    """

    def partition_by_block(
        df: DataFrame, time_col: str, look_back: int = 0
    ) -> DataFrame:
        # A union preserves partitioning only if each side has exactly one, so replace the block's source column.
        blocked = assign_blocks(df, time_col, block_seconds, look_back).withColumn(
            time_col, F.unix_micros(time_col)
        )
        return blocked.withColumnRenamed(time_col, "_time").repartition(BLOCK, *keys)

    payload_columns = [column for column in right.columns if column not in keys]
    packed_right = right.select(
        *keys, right_time, F.struct(*payload_columns).alias("_right")
    )
    sides = [
        partition_by_block(left, left_time),
        partition_by_block(packed_right, right_time, tolerance_seconds),
    ]
    unioned = union_by_name(sides).withColumn("_is_left", F.isnull("_right"))
    fill_window = (
        Window.partitionBy(BLOCK, *keys)
        .orderBy("_time", "_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    match = F.col("_right")
    within_tolerance = (
        seconds_between(match[right_time], left_time) <= tolerance_seconds
    )
    return (
        unioned.withColumn(
            "_right", F.last("_right", ignorenulls=True).over(fill_window)
        )
        .filter("_is_left")
        .withColumn(left_time, F.timestamp_micros("_time"))
        .select(
            *left.columns,
            *(
                F.when(within_tolerance, match[column]).alias(column)
                for column in payload_columns
            )
        )
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    band_seconds: int,
) -> DataFrame:
    """Inner join rows with the same key whose timestamps are at most `band_seconds` apart in either direction.

    The block size equals `band_seconds`, so the number of candidate pairs is a small multiple of the matches.
    """
    replicated_left = assign_blocks(
        left, left_time, band_seconds, look_back=band_seconds, look_ahead=band_seconds
    )
    return (
        replicated_left.join(
            assign_blocks(right, right_time, band_seconds), [*keys, BLOCK]
        )
        .filter(F.abs(seconds_between(left_time, right_time)) <= band_seconds)
        .drop(BLOCK)
    )
