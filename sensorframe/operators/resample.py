"""Assign, aggregate and align tumbling time windows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.times import (
    HOUR,
    floor_time,
    shift_time,
    time_bucket_index,
    utc_date,
)
from sensorframe.schemas import WINDOW_END, WINDOW_START


def with_window_end(df: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Add ``window_end`` right after ``window_start``."""
    insert_at = df.columns.index(WINDOW_START) + 1
    window_end = shift_time(WINDOW_START, window_seconds).alias(WINDOW_END)
    return df.select(*df.columns[:insert_at], window_end, *df.columns[insert_at:])


def assign_windows(
    df: DataFrame, time_col: str, window_seconds: int = HOUR
) -> DataFrame:
    """Add each row's half-open, epoch-aligned window. Rows with a null timestamp are dropped."""
    valid_df = df.filter(df[time_col].isNotNull())
    return with_window_end(
        valid_df.withColumn(WINDOW_START, floor_time(time_col, window_seconds)),
        window_seconds,
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, Column],
    window_seconds: int = HOUR,
) -> DataFrame:
    """Return one row per key and non-empty window, with ``window_start`` and the named aggregates.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task and window. Each key's
    row count is then bounded by the number of windows in the time range, which makes per-key window functions safe.
    """
    return (
        assign_windows(df, time_col, window_seconds)
        .groupBy(*keys, WINDOW_START)
        .agg(*named(aggregates))
    )


def daily_slot_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, slot_seconds: int
) -> DataFrame:
    """Count rows (``row_count``) and non-empty time slots (``slot_count``) per key and UTC ``event_date``.

    Slots are packed into 64-bit bitmaps, so the exact distinct count shuffles bitmaps instead of individual slots.
    """
    bitmaps = (
        df.withColumn("_slot", time_bucket_index(time_col, slot_seconds))
        .groupBy(
            *keys, utc_date(time_col).alias("event_date"), F.shiftright("_slot", 6)
        )
        .agg(
            F.count("*").alias("row_count"),
            F.bit_or(F.expr("shiftleft(1L, int(_slot & 63))")).alias("_bits"),
        )
    )
    return bitmaps.groupBy(*keys, "event_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.bit_count("_bits")).alias("slot_count"),
    )


def align_frames(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine resampled DataFrames with a full outer join on `keys`. Null keys never match.

    Join keys must have the same type in every DataFrame. Otherwise Spark would compare TIMESTAMP and TIMESTAMP_NTZ
    values using the session time zone and silently misalign them.
    """
    for key in keys:
        key_types = {df.schema[key].dataType.simpleString() for df in dfs}
        if len(key_types) > 1:
            raise TypeError(
                f"Key {key} has differing types: {', '.join(sorted(key_types))}"
            )
    return reduce(lambda left, right: left.join(right, list(keys), "full_outer"), dfs)
