"""Hourly sums and counts. Unlike means they are additive, so late-arriving readings are weighted correctly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.measures import MEASURES
from sensorframe.operators.resample import resample
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START

_TOTAL_COLUMNS = [
    f"{measure.name}_{stat}" for measure in MEASURES for stat in ("sum", "count")
]


def hourly_totals(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum and count each measure in `union_feed_readings` output, grouped by machine, hour and any extra keys."""
    sums = {f"{measure.name}_sum": F.sum(measure.column) for measure in MEASURES}
    counts = {f"{measure.name}_count": F.count(measure.column) for measure in MEASURES}
    return resample(readings, [MACHINE_ID, *extra_keys], EVENT_TIME, sums | counts)


def means_from_totals(totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge `hourly_totals` rows per machine and hour, returning the totals, means and any extra aggregates."""
    combined = totals.groupBy(MACHINE_ID, WINDOW_START).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS), *aggregates
    )
    means = {
        measure.average: F.try_divide(f"{measure.name}_sum", f"{measure.name}_count")
        for measure in MEASURES
    }
    return combined.withColumns(means)
