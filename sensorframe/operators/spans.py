"""Gap-based sessionization: group each key's rows into spans of continuous activity.

A span has ``span_start`` and ``span_end``, its first and last timestamps. Rows are pre-aggregated into one span per
time slot. Slots are as long as the gap threshold, so no gap within a slot can exceed it. This bounds each key's row
count by the number of slots in the time range, regardless of its number of readings, and only those rows are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.times import seconds_between
from sensorframe.operators.resample import resample
from sensorframe.schemas import WINDOW_START

SPAN_START = "span_start"
SPAN_END = "span_end"


def build_slot_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one span per key and non-empty time slot, with the named aggregates."""
    span_bounds = {SPAN_START: F.min(time_col), SPAN_END: F.max(time_col)}
    return resample(
        df, keys, time_col, {**span_bounds, **(aggregates or {})}, gap_seconds
    ).drop(WINDOW_START)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge a key's spans that overlap or are at most `gap_seconds` apart, applying `aggregates` to other columns."""
    window = Window.partitionBy(*keys).orderBy(SPAN_START)
    max_previous_end = F.max(SPAN_END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", seconds_between(max_previous_end, SPAN_START) > gap_seconds
        )
        .withColumn("_chain", F.count_if("_opens").over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min(SPAN_START).alias(SPAN_START),
            F.max(SPAN_END).alias(SPAN_END),
            *named(aggregates or {})
        )
        .drop("_chain")
    )
