"""Gap filling for time series with one row per key and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.numbers import interpolate
from sensorframe.functions.times import HOUR, seconds_between, shift_time
from sensorframe.operators.blocks import BLOCK, BLOCK_SECONDS, assign_blocks


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the key's last non-null value, regardless of age. Leading nulls remain.

    Each key is sorted in one task, which suits resampled series. Use `forward_fill_in_blocks` on raw readings.
    """
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {
            column: F.last(column, ignorenulls=True).over(fill_window)
            for column in columns
        }
    )


def forward_fill_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Apply `forward_fill` in time blocks to handle series of any length. Keys and timestamps must be non-null.

    Each block is filled independently, then remaining nulls take the last non-null value from earlier blocks.
    """
    blocked = assign_blocks(df, time_col, block_seconds)
    block_last_values = blocked.groupBy(*keys, BLOCK).agg(
        *(
            F.max_by(column, F.when(F.isnotnull(column), F.col(time_col))).alias(column)
            for column in columns
        )
    )
    prev_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_values = F.struct(
        *(
            F.last(column, ignorenulls=True).over(prev_window).alias(column)
            for column in columns
        )
    )
    block_fill_values = block_last_values.select(
        *keys, BLOCK, prev_values.alias("_opening")
    )
    return (
        forward_fill(blocked, [BLOCK, *keys], time_col, columns)
        .join(block_fill_values.hint("merge"), [BLOCK, *keys], "left")
        .withColumns(
            {
                column: F.coalesce(F.col(column), F.col("_opening")[column])
                for column in columns
            }
        )
        .select(df.columns)
    )


def interpolate_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    column: str,
    max_steps: int,
    step_seconds: int = HOUR,
) -> DataFrame:
    """Linearly interpolate a resampled series between non-null values at most `max_steps` apart.

    Returns the keys, `time_col`, `column` and ``is_interpolated`` for each observed or interpolated step.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    steps, step = F.col("_steps"), F.col("_step")
    return (
        df.filter(F.isnotnull(column))
        .withColumn("_next", F.lead(column).over(window))
        .withColumn(
            "_steps",
            (
                seconds_between(time_col, F.lead(time_col).over(window)) / step_seconds
            ).cast("long"),
        )
        .withColumn(
            "_step",
            F.explode(
                F.sequence(F.lit(0), F.when(steps <= max_steps, steps - 1).otherwise(0))
            ),
        )
        .select(
            *keys,
            shift_time(time_col, step * step_seconds).alias(time_col),
            F.when(step > 0, interpolate(column, "_next", step / steps))
            .otherwise(F.col(column))
            .alias(column),
            (step > 0).alias("is_interpolated"),
        )
    )
