"""Jobs that use the log's original event times: as-of joins, time-weighted means and sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    seconds_between,
    shift_time,
    time_bucket_start,
)
from sensorframe.measures import LOG_MEASURES, RPM, TEMP, VIB
from sensorframe.operators.asof import asof_join
from sensorframe.operators.blocks import BLOCK, assign_blocks
from sensorframe.operators.spans import (
    SPAN_END,
    SPAN_START,
    merge_spans,
    build_slot_spans,
)
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import (
    average_per_timestamp,
    readings,
    select_measure_readings,
)
from sensorframe.sources.tables import read_feeds, read_table


def with_engine_state(
    log: DataFrame, vibration: DataFrame, tolerance_seconds: int = 5 * MINUTE
) -> DataFrame:
    """As-of join each vibration sample to the machine's latest log sample, if at most `tolerance_seconds` old."""
    engine_state = average_per_timestamp(log, LOG_MEASURES).withColumnRenamed(
        EVENT_TIME, "log_time"
    )
    return asof_join(
        average_per_timestamp(vibration, [VIB]),
        engine_state,
        [MACHINE_ID],
        EVENT_TIME,
        "log_time",
        tolerance_seconds,
    )


def asof_align_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both feeds without downsampling by joining each vibration reading to the last logged engine state."""
    return with_engine_state(*read_feeds(spark, data_dir))


def compute_time_weighted_means(
    log: DataFrame, max_hold_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute hourly time-weighted mean temperature, holding each value until the next for at most `max_hold_seconds`."""
    samples = average_per_timestamp(select_measure_readings(log, TEMP), [TEMP])
    next_event_time = F.lead(EVENT_TIME).over(
        Window.partitionBy(BLOCK, MACHINE_ID).orderBy(EVENT_TIME)
    )
    hold_start = F.greatest(EVENT_TIME, time_bucket_start(BLOCK, HOUR))
    hold_end = F.least(
        next_event_time,
        shift_time(EVENT_TIME, max_hold_seconds),
        time_bucket_start(F.col(BLOCK) + 1, HOUR),
    )
    held_micros = F.col("held_micros")
    return (
        assign_blocks(samples, EVENT_TIME, HOUR, look_back=max_hold_seconds)
        .withColumn("held_micros", micros_between(hold_start, hold_end))
        .filter(held_micros > 0)
        .groupBy(BLOCK, MACHINE_ID)
        .agg(
            (F.sum(held_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(held_micros * F.col(TEMP.column)) / F.sum(held_micros)).alias(
                "weighted_temp"
            ),
        )
        .select(
            MACHINE_ID,
            time_bucket_start(BLOCK, HOUR).alias(WINDOW_START),
            "covered_seconds",
            "weighted_temp",
        )
    )


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly mean temperature, time-weighted to avoid bias from irregular sampling and duplicate rows."""
    return compute_time_weighted_means(read_table(spark, data_dir, "sensor_log"))


def find_operating_sessions(
    log: DataFrame, gap_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Sessionize each machine's readings with positive RPM, splitting on gaps longer than `gap_seconds`."""
    running_readings = readings(log).filter(F.col(RPM.column) > 0)
    slot_aggregates = {
        "reading_count": F.count("*"),
        "rpm_sum": F.sum(RPM.column),
        "max_temp": F.max(TEMP.column),
    }
    session_aggregates = {
        "reading_count": F.sum("reading_count"),
        "rpm_sum": F.sum("rpm_sum"),
        "max_temp": F.max("max_temp"),
    }
    slot_spans = build_slot_spans(
        running_readings, [MACHINE_ID], EVENT_TIME, gap_seconds, slot_aggregates
    )
    return merge_spans(
        slot_spans, [MACHINE_ID], gap_seconds, session_aggregates
    ).select(
        MACHINE_ID,
        F.col(SPAN_START).alias("session_start"),
        F.col(SPAN_END).alias("session_end"),
        seconds_between(SPAN_START, SPAN_END).alias("duration_seconds"),
        "reading_count",
        (F.col("rpm_sum") / F.col("reading_count")).alias("avg_rpm"),
        "max_temp",
    )


def operating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's operating sessions, for engine-hour and duty-cycle reports."""
    return find_operating_sessions(read_table(spark, data_dir, "sensor_log"))
