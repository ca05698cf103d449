"""Feed completeness checks, gap detection and machine ID reconciliation."""

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.times import DAY, in_date_range, seconds_between
from sensorframe.measures import LOG, SAMPLING_SECONDS, VIBRATION
from sensorframe.operators.grid import expand_to_dates
from sensorframe.operators.records import union_by_name, unpivot_groups
from sensorframe.operators.resample import daily_slot_counts
from sensorframe.operators.spans import SPAN_END, SPAN_START, build_slot_spans
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import (
    union_feed_readings,
    select_rows_with_machine_id,
    apply_per_feed,
    readings,
)
from sensorframe.sources.tables import read_feeds, read_table


def completeness(
    log: DataFrame,
    vibration: DataFrame,
    equipment: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Count how many of the expected sampling slots contain a row, per registered machine, date and feed."""

    def count_slots(df: DataFrame, feed: str, _) -> DataFrame:
        in_range = readings(df).filter(in_date_range(EVENT_TIME, start_date, end_date))
        return daily_slot_counts(
            in_range, [MACHINE_ID], EVENT_TIME, SAMPLING_SECONDS[feed]
        )

    machine_days = expand_to_dates(
        equipment.select(MACHINE_ID), "event_date", start_date, end_date
    )
    slots_by_feed = {
        feed: {"expected_slots": F.lit(DAY // step).cast("long")}
        for feed, step in SAMPLING_SECONDS.items()
    }
    expected = unpivot_groups(machine_days, machine_days.columns, "feed", slots_by_feed)
    return (
        expected.join(
            apply_per_feed(log, vibration, count_slots),
            [MACHINE_ID, "event_date", "feed"],
            "left",
        )
        .fillna(0, ["row_count", "slot_count"])
        .select(
            *expected.columns,
            F.col("slot_count").alias("seen_slots"),
            (F.col("row_count") - F.col("slot_count")).alias("surplus_rows"),
            (F.col("slot_count") / F.col("expected_slots")).alias("completeness"),
        )
    )


def feed_completeness(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 2, 25),
    end_date: dt.date = dt.date(2026, 3, 3),
) -> DataFrame:
    """Compare each registered machine's readings with its expected sampling grid, per day and feed."""
    return completeness(
        *read_feeds(spark, data_dir),
        read_table(spark, data_dir, "equipment"),
        start_date,
        end_date,
    )


def find_gaps(
    log: DataFrame, vibration: DataFrame, max_gap_steps: int = 10
) -> DataFrame:
    """Find gaps longer than `max_gap_steps` sampling intervals, and flag whether the other feed reported during each.

    Both feeds are aggregated to spans: the first and last timestamp in slots no longer than any reported gap. A span
    therefore can't contain an entire gap, so the other feed has a row inside the gap if one of its spans overlaps it.
    """
    spans = build_slot_spans(
        union_feed_readings(log, vibration),
        [MACHINE_ID, "feed"],
        EVENT_TIME,
        max_gap_steps * min(SAMPLING_SECONDS.values()),
    )
    preceding_window = (
        Window.partitionBy(MACHINE_ID)
        .orderBy("micros")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_seen = {
        feed: F.max(F.when(F.col("feed") == feed, F.col(SPAN_END))).over(
            preceding_window
        )
        for feed in (LOG, VIBRATION)
    }

    def choose_by_feed(
        log_value: Column | int, vibration_value: Column | int
    ) -> Column:
        return F.when(F.col("feed") == LOG, log_value).otherwise(vibration_value)

    gap_start = choose_by_feed(F.col(LOG), F.col(VIBRATION))
    return (
        spans.withColumn("micros", F.unix_micros(SPAN_START))
        .withColumns(last_seen)
        .select(
            MACHINE_ID,
            "feed",
            gap_start.alias("gap_start"),
            F.col(SPAN_START).alias("gap_end"),
            seconds_between(gap_start, SPAN_START).alias("gap_seconds"),
            F.coalesce(
                choose_by_feed(F.col(VIBRATION), F.col(LOG)) > gap_start, F.lit(False)
            ).alias("other_feed_alive"),
        )
        .filter(
            F.col("gap_seconds")
            > max_gap_steps
            * choose_by_feed(SAMPLING_SECONDS[LOG], SAMPLING_SECONDS[VIBRATION])
        )
    )


def transmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each feed, using the other feed to distinguish a sensor outage from a stopped machine."""
    return find_gaps(*read_feeds(spark, data_dir))


def reconcile_ids(
    log: DataFrame, vibration: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Classify each machine ID in the feeds or register as ``reporting``, ``silent``, ``misspelt`` or ``unknown``.

    An ID is misspelt if it differs from a registered ID only in leading or trailing spaces and ASCII letter case.
    """
    occurrences = union_by_name(
        [
            apply_per_feed(
                log,
                vibration,
                lambda df, *_: select_rows_with_machine_id(df).select(MACHINE_ID),
            ),
            equipment.select(MACHINE_ID),
        ]
    )
    id_counts = occurrences.groupBy(MACHINE_ID).agg(
        F.bool_or(F.isnull("feed")).alias("is_registered"),
        *(
            F.count_if(F.col("feed") == feed).alias(f"{feed}_rows")
            for feed in (LOG, VIBRATION)
        ),
    )
    normalised_id = F.translate(
        F.trim(MACHINE_ID), string.ascii_lowercase, string.ascii_uppercase
    ).alias("plain_id")
    id_lookup = equipment.groupBy(normalised_id).agg(
        F.min(MACHINE_ID).alias("nearest_id")
    )
    is_registered = F.col("is_registered")
    status = (
        F.when(
            is_registered & (F.col("log_rows") + F.col("vibration_rows") > 0),
            "reporting",
        )
        .when(is_registered, "silent")
        .when(F.isnotnull("nearest_id"), "misspelt")
        .otherwise("unknown")
    )
    registered_id = F.when(is_registered, F.col(MACHINE_ID)).otherwise(
        F.col("nearest_id")
    )
    return (
        id_counts.select("*", normalised_id)
        .join(id_lookup, "plain_id", "left")
        .select(
            MACHINE_ID,
            status.alias("id_status"),
            registered_id.alias("registered_id"),
            "log_rows",
            "vibration_rows",
        )
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feeds with the equipment register to find non-reporting machines and misspelt or unknown IDs."""
    return reconcile_ids(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "equipment")
    )
