"""Convert raw feeds to typed readings.

A feed may be a flat table, nested records or already typed readings, and every job that takes a feed accepts all
three. Typed readings have an ``event_time`` and measures that are finite or null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.numbers import finite_or_null, is_finite
from sensorframe.measures import FEED_MEASURES, LOG, MEASURES, VIBRATION, Measure
from sensorframe.operators.blocks import aggregate_by_timestamp
from sensorframe.operators.records import (
    flatten,
    parse_time,
    union_by_name,
    unpivot_groups,
)
from sensorframe.schemas import EVENT_TIME, LOG_STRUCTS, MACHINE_ID


def _flatten_feed(feed: DataFrame) -> DataFrame:
    struct_columns = [name for name in LOG_STRUCTS if name in feed.columns]
    column_mapping = {
        "timestamp": EVENT_TIME,
        **{measure.field: measure.column for measure in MEASURES},
    }
    return flatten(feed, struct_columns).withColumnsRenamed(column_mapping)


def _nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {m.column: finite_or_null(m.column) for m in MEASURES if m.column in df.columns}
    )


def _drop_null_machine_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col(MACHINE_ID).isNotNull())


def to_typed_rows(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Every row, typed. Invalid time text becomes null, or fails the job if `strict`."""
    return _nullify_non_finite_measures(
        parse_time(_flatten_feed(feed), EVENT_TIME, "fail" if strict else "null")
    )


def select_timestamped_rows(feed: DataFrame) -> DataFrame:
    """Return the typed rows that have a valid timestamp."""
    return _nullify_non_finite_measures(
        parse_time(_flatten_feed(feed), EVENT_TIME, "drop")
    )


def select_rows_with_machine_id(feed: DataFrame) -> DataFrame:
    """Return the typed rows that have a machine id, even if their timestamp is invalid."""
    return to_typed_rows(_drop_null_machine_ids(feed))


def readings(feed: DataFrame) -> DataFrame:
    """Return the typed rows that have both a machine id and a valid timestamp. Measures may be null."""
    return select_timestamped_rows(_drop_null_machine_ids(feed))


def select_measure_readings(feed: DataFrame, measure: Measure) -> DataFrame:
    """Return the `readings` with a finite value for `measure`, dropping the other measure columns."""
    finite_df = _flatten_feed(_drop_null_machine_ids(feed)).filter(
        is_finite(measure.column)
    )
    return parse_time(
        finite_df.drop(*(other.column for other in MEASURES if other != measure)),
        EVENT_TIME,
        "drop",
    )


def average_per_timestamp(feed: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return one row per machine and timestamp, averaging each measure across duplicates."""
    means = [F.avg(measure.column).alias(measure.column) for measure in measures]
    return aggregate_by_timestamp(readings(feed), [MACHINE_ID], EVENT_TIME, *means)


def apply_per_feed(
    log: DataFrame,
    vibration: DataFrame,
    transform: Callable[[DataFrame, str, Sequence[Measure]], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, feed_name, measures)`` to each feed and union the results, adding a ``feed`` column."""
    return union_by_name(
        transform(df, feed_name, FEED_MEASURES[feed_name]).withColumn(
            "feed", F.lit(feed_name)
        )
        for feed_name, df in ((LOG, log), (VIBRATION, vibration))
    )


def union_feed_readings(
    log: DataFrame, vibration: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the `readings` of both feeds, keeping `extra_columns`. In each row, the other feed's measures are null."""

    def select_readings(df: DataFrame, _, measures: Sequence[Measure]) -> DataFrame:
        return readings(df).select(
            MACHINE_ID,
            EVENT_TIME,
            *extra_columns,
            *(measure.column for measure in measures)
        )

    return apply_per_feed(log, vibration, select_readings)


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Unpivot typed rows into one row per ``measure`` with a non-null ``value``."""
    long_df = unpivot_groups(
        df,
        id_columns,
        "measure",
        {measure.name: {"value": measure.column} for measure in measures},
    )
    return long_df.filter(F.isnotnull("value"))
