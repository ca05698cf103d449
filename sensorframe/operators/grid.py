"""Time grids of expected sampling times for each row of an entity table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.times import dates_between, shift_time

_TICKS_PER_CHUNK = 1024
_TICKS_PER_TASK = 8_000_000


def expand_to_grid(
    entities: DataFrame, start: dt.datetime, end: dt.datetime, step_seconds: int
) -> DataFrame:
    """Return one row per entity and tick in ``[start, end)``, with a zero-based ``tick_index`` and ``tick_time``.

    A small entity table can expand into a huge grid, so chunks of ticks are repartitioned according to the output size
    before they are exploded.
    """
    if step_seconds <= 0:
        raise ValueError("The step must be positive")
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("The start and end need a time zone")
    n_ticks = max(0, -((start - end) // dt.timedelta(seconds=step_seconds)))
    last_index = F.lit(n_ticks - 1).cast("long")
    n_tasks = max(
        entities.sparkSession.sparkContext.defaultParallelism,
        entities.count() * n_ticks // _TICKS_PER_TASK,
    )
    offsets = (
        F.sequence(F.lit(0), last_index, F.lit(_TICKS_PER_CHUNK))
        if n_ticks
        else F.array().cast("array<long>")
    )
    offset = F.col("_chunk")
    return (
        entities.withColumn("_chunk", F.explode(offsets))
        .repartition(n_tasks)
        .withColumn(
            "tick_index",
            F.explode(
                F.sequence(offset, F.least(offset + (_TICKS_PER_CHUNK - 1), last_index))
            ),
        )
        .withColumn(
            "tick_time", shift_time(F.lit(start), F.col("tick_index") * step_seconds)
        )
        .drop("_chunk")
    )


def expand_to_dates(
    entities: DataFrame, output_col: str, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return one row per entity and date from `start_date` to `end_date`, inclusive."""
    return entities.withColumn(
        output_col, F.explode(F.lit(dates_between(start_date, end_date)))
    )
